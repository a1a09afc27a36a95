"""Streaming jobs run to completion over static tables."""
