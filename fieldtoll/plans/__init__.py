"""Batch jobs. Each reads its inputs and writes its outputs at the given paths, and can be rerun."""
