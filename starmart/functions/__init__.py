"""Column expressions and domain vocabularies."""
