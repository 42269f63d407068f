"""Data quality checks and audits for invalid deliveries, data loss and changes between loads."""
