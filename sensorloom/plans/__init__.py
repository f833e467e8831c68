"""Idempotent batch jobs. Each reads its inputs, applies operators and writes the result."""
