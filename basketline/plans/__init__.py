"""Idempotent batch jobs. Each reads sources, applies operators and writes the results."""
