"""Maintenance jobs that merge, correct, repartition and compact stored trip tables."""
