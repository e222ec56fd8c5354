"""Corpus preparation for language-model training: duplicates, tokens, packing, quality, search."""
