"""A Spark pipeline for bike-share trips, from downloaded archives to dashboard reports."""

__version__ = "0.1.0"
