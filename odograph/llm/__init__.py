"""Prepare text corpora for language model training: filter, deduplicate, extract and pack."""
