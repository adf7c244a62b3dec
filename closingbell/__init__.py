"""End-of-day equity data on Spark: ingestion of listing pages and quotes, data marts, quality checks and analytics."""

__version__ = "0.1.0"
