"""Tallycast: profiling, tabular models and demand forecasting as Spark jobs."""

__version__ = "0.1.0"
