"""Column expressions: text matching, formatting and dictionary lookups."""
