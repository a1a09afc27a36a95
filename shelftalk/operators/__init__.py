"""Generic DataFrame operators that are independent of the review domain and stay distributed under key skew."""
