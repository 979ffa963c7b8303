"""Operators for preparing language-model training text: filters, deduplication, tokens, mixing."""
