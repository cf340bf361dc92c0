"""Data quality checks for staged feeds and audits of raw feeds."""
