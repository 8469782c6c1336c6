"""Models trained on hospital records. Intended for planning and data quality checks, not for clinical decisions."""
