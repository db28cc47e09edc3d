"""Preparing text corpora for language-model training: filtering, deduplication, tokenization, packing and file formats."""
