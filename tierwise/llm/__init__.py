"""Operators for preparing language-model training data: language, quality and
duplicate detection, sharding, source mixing, tokenization and vector search."""
