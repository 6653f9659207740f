"""Jobs that analyse legal documents and their relationships."""
