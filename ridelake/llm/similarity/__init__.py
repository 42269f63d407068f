"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
