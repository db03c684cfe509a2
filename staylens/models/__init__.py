"""Models fitted with distributed aggregations and evaluated on held-out data."""
