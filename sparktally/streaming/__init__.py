"""Structured Streaming jobs that run to the end of the available input and resume from
their checkpoint."""
