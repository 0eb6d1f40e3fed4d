"""Data loads, reports and forecasts for a city's police, fire and service records, built on Apache Spark."""

__version__ = "0.1.0"
