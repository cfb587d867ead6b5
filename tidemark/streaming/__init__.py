"""Structured Streaming jobs that keep keyed tables current from change feeds."""
