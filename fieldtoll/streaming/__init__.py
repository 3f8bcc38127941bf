"""Structured Streaming jobs. All are restartable, and none drops late-arriving data."""
