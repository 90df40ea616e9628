"""Readers for the crawl index and its companion tables."""
