"""Structured Streaming jobs that keep output tables up to date.

No job sets a watermark, so late rows are never dropped and results do not depend on
batch boundaries, arrival order or restarts.
"""
