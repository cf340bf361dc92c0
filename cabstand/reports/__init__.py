"""Analytical reports on raw trips, fact tables and marts."""
