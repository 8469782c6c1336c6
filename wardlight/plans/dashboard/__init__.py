"""Datasets for the six dashboard pages. None of them contains a patient, admission or stay id."""
