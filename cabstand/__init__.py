"""Load, clean, validate and analyse taxi and for-hire trip data with Spark."""

__version__ = "0.1.0"
