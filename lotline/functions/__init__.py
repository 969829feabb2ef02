"""Column-expression builders shared by the operators (text, statistics, JSON)."""
