"""Column expressions and the metric catalog shared by all operators."""
