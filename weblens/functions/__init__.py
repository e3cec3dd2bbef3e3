"""Column expressions used by all operators."""
