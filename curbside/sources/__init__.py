"""Readers for published trip data, and readers and writers for Parquet tables."""
