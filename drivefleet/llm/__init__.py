"""Preparation of text corpora for language-model training: filters, de-duplication, scrubbing and packing."""
