"""Table sources and sinks: folders, stores, databases and exchange formats."""
