"""Preparing text corpora for model training: deduplication, filtering,
sanitising, tokenising, packing and sharding of a table of documents."""
