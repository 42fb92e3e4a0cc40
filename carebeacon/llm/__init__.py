"""Preparation of language-model training corpora: formatting, filtering, deduplication, mixing and sharding."""
