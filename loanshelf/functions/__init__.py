"""Column expressions: times and text encodings."""
