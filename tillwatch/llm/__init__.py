"""Corpus preparation for language-model training: search, deduplication, cleaning, scoring and packing."""
