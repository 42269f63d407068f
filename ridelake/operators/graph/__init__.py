"""Iterative graph algorithms built from joins and aggregations.

Edges have non-null ``src`` and ``dst`` columns, plus ``weight`` for weighted algorithms. Results
are keyed by ``node``. Every algorithm checkpoints to shared storage to truncate its lineage and
runs until convergence.
"""
