"""Curbside: a PySpark data warehouse for taxi trips, with analytics and models."""

__version__ = "0.1.0"
