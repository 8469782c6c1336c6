"""Readers and writers for hospital tables: Parquet folders, raw CSV folders, the catalog and persisted tables."""
