"""Operators that prepare text corpora for training: cleaning, deduplication, mixing, sharding and packing."""
