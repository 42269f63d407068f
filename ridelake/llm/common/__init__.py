"""Shared utilities for corpus operators: text batching, scratch tables and task-side file I/O."""
