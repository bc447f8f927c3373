"""Structured Streaming jobs over landed archives and arriving posts."""
