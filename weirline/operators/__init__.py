"""Table operators that take more than one built-in, written to hold up under skew."""
