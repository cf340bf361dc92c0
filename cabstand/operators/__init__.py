"""Domain-agnostic transformations that are robust to key skew."""
