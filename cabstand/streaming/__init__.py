"""Structured Streaming jobs that publish and consume trip messages and watch for new files."""
