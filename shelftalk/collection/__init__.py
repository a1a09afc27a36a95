"""Ingest reviews from captured HTTP responses.

``responses`` selects one fetch attempt per run and URL, ``pages`` parses the bodies, ``walk`` traverses each run from
its listing to its reviews, ``crawl`` orchestrates those steps, and ``ingest`` stores the reviews that are new under
the ``policy``.
"""
