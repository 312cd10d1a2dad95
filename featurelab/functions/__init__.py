"""Column-level functions: text splitting, vector helpers and parsers."""
