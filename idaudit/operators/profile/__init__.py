"""Per-column and table-level statistics of any table, computed in few passes."""
