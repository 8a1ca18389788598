"""Corpus operators: search, packing, deduplication, sharding, mixing,
classification and web archives over large document and vector tables."""
