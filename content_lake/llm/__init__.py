"""Operators for preparing text corpora: sharding, mixing, deduplication, filtering, archiving and packing."""
