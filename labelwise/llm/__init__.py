"""Preparation of language-model training text: filtering, deduplication, redaction, mixing and sharding."""
