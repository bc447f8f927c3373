"""Reusable DataFrame operators: versioning, label joins, top-k, graphs."""
