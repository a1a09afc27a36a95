"""Jobs for reading, validating, maintaining, importing into and exporting from the review store."""
