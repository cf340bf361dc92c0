"""Multi-step pipelines that load, validate and build tables in dependency order."""
