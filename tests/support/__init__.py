"""Test data builders, pure-Python reference implementations and result comparison helpers."""
