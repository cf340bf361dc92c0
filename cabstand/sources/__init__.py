"""Readers for monthly files, lookup files, paginated JSON APIs and relational databases."""
