"""Column expression helpers that take column names and return a native Spark ``Column``."""
