"""Column expressions: tokenizers, renderers, amount and item rules."""
