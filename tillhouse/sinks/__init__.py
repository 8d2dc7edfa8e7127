"""Sinks for the Parquet warehouse and relational databases."""
