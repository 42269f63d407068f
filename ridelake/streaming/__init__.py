"""Incremental Structured Streaming jobs. Each resumes from its checkpoint after a restart."""
