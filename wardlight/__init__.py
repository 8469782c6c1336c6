"""Data quality checks and outcome analytics for hospital records, on Apache Spark."""

__version__ = "0.1.0"
