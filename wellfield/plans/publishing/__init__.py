"""Publish the model to downstream consumers as map layers, extracts and exchange files."""
