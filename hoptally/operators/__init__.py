"""Job-agnostic DataFrame operators that stay balanced under key skew."""
