"""A trip warehouse on Spark: CSV uploads, an incremental star schema, reports and load monitoring."""
