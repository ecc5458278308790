"""Preparation of text corpora: archives, deduplication, filtering, packing and sharding."""
