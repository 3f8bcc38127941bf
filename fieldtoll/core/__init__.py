"""Shared utilities for columns, storage paths, scratch space, joins and logging."""
