"""Samples, suggestions and outliers for manual data review."""
