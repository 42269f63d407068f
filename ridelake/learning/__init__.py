"""ML models for trips. Each is trained on data before a cutoff date and scored on later data."""
