"""General-purpose DataFrame operators that scale under heavy key skew."""
