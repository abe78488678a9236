"""Reusable DataFrame operators: numbering, ordered scans, keyed changes, checks."""
