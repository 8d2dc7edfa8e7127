"""Staging tables and reports for a restaurant chain, built on Spark from point-of-sale feeds."""
