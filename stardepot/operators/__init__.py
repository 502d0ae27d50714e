"""Domain-free DataFrame transformations; column names are parameters."""
