"""Service request reports and models."""
