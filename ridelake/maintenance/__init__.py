"""Incremental table maintenance for reissued source files, reprocessing only what changed."""
