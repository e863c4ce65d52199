"""Domain-independent distributed algorithms that stay balanced under heavy key skew."""
