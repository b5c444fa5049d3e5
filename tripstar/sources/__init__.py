"""Table sources and sinks: files, the session catalog and SQL databases."""
