"""Streaming jobs that process new files as they are added to the trip tables.

Trips can arrive months late and duplicates arbitrarily far apart, so no watermark could safely evict a trip
from Spark's state store. These jobs keep their state in Parquet instead, partitioned by source file.
A trip ID includes its source file, so each micro-batch reads state only for the source files it contains.
"""
