"""Rainfare: Spark jobs that measure the impact of weather on a cab fleet's revenue."""

__version__ = "0.1.0"
