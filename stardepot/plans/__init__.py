"""The flight warehouse: staging, load, publish, export and the queries over it."""
