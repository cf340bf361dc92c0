"""Approximate aggregations, graph analytics and statistical models built on the trip fact tables."""
