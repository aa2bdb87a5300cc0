"""Table-agnostic column expressions and scalar helpers."""
