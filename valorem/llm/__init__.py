"""Preparation of training text: sharding, deduplication, filtering, archives, packing."""
