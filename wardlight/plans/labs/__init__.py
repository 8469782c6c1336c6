"""Analyses of lab results, the largest table by far."""
