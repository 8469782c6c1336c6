"""The two row-level tables and the aggregate reports that the reporting job publishes.

Nothing is deduplicated or dropped here: duplicate patient rows duplicate their admissions, and negative
lengths of stay are included in the median. Use the quality checks to assess how reliable the figures are.
"""
