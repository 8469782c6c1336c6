"""Routine data quality checks, and audits that list the failing records."""
