"""Bulk edits of the model, and the views that editors work with."""
