"""Reading tables by name from a folder, and the entity registry that maps IDs to columns."""
