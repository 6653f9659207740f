"""Jobs that profile the legacy tables before and after a migration."""
