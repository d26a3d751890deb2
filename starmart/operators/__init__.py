"""Generic DataFrame operators, independent of the marketplace schema."""
