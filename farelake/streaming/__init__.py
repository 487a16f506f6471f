"""Structured Streaming jobs over a landing directory of trip files.

Trips can arrive months late with timestamps that are off by years, so no event-time watermark is
safe, and without one the state store grows unbounded. State is therefore stored in partitioned
Parquet, and each micro-batch reads and rewrites only the partitions it affects.
"""
