"""Whole jobs composed from the operators: search, answer, enrich, ingest."""
