"""Preparation of language-model training data: cleaning, scoring, deduplication and packing of text corpora."""
