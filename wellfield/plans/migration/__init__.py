"""Migration from the legacy tables to the model: pull, migrate, push and subsequent upserts."""
