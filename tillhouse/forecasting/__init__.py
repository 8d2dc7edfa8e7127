"""Models of order volume and travel time, fitted with aggregations."""
