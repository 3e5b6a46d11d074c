"""Retail demand forecasting and inventory planning on Apache Spark."""

__version__ = "0.1.0"
