"""Corpus deduplication for byte strings, word passages and whole documents."""
