"""Streaming jobs. Late data is never dropped unless explicitly configured."""
