"""Structured Streaming jobs that keep tables current from change feeds."""
