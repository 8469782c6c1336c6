"""Batch ingestion of small CSV deliveries from many sites, stored as one row per file."""
