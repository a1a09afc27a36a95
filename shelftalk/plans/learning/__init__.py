"""Machine learning jobs on review text. Duplicate reviews are counted once."""
