"""Column expressions for IDs, bit masks of entity sets, column-name matching and SQL functions."""
