"""A PySpark data warehouse for scholarly works: ingestion, loading, validation, analytics and export."""

__version__ = "0.1.0"
