"""The warehouse models: staged feeds, facts and marts."""
