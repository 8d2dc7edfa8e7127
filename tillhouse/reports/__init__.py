"""Reports built on staging tables, exported facts and raw responses in the landing table."""
