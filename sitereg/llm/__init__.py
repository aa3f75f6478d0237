"""Operators that prepare text for language-model training: cleaning, filtering, deduplication, tokens, search."""
