"""Load plans: which responses to load for each feed and how to apply them to its tables."""
