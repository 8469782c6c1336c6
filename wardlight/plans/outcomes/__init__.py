"""Mortality, length-of-stay and utilization breakdowns and adjustments that extend the published reports."""
