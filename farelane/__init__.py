"""Farelane: Spark jobs for a city-transport data warehouse and its analytics."""

__version__ = "0.1.0"
