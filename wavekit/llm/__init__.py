"""Training-data operators on document corpora: counting, filtering, deduplication and packing."""
