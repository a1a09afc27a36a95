"""Readers and writers for the input tables, the review store, and related file formats."""
