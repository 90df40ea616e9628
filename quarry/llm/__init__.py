"""Preparing training text for language models: filtering, deduplication, mixing, scoring and sharding."""
