"""Reports built from the fact and dimension tables."""
