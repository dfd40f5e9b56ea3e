"""Models fitted with Spark aggregations and stored as tables."""
