"""Diagnosis mix and co-occurrence analyses."""
