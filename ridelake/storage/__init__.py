"""Output storage: immutable Parquet folders that are committed atomically."""
