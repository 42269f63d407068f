"""Station data derived from trips, since the source has no station table."""
