"""Structured Streaming jobs: exactly-once staging of arriving files, arrival counts, de-duplication."""
