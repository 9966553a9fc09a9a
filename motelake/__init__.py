"""PySpark ingestion, rollups, analytics and maintenance for radio sensor networks."""

__version__ = "0.1.0"
