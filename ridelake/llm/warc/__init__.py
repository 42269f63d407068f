"""Writing, deduplicating and reading web archives in the WARC 1.1 format."""
