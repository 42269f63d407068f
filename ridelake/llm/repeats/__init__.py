"""Exact substring deduplication across a corpus, at word or byte level."""
