"""Data quality checks for the model."""
