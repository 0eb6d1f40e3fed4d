"""Demand time series and forecasts."""
