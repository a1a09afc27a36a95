"""Ratings and reports computed from the stored reviews. Unless stated otherwise, duplicate reviews are counted once."""
