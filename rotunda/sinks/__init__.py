"""Output sinks: published tables, file exports and shared scratch storage."""
