"""Generic DataFrame transformations with no restaurant-specific logic."""
