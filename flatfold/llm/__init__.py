"""Preparation of language-model training data: deduplication, scoring, mixing, packing and search."""
