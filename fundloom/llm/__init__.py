"""Preparation of text corpora for language-model training: filters, scores, near-duplicate removal, mixing, packing."""
