"""Jobs over the warehouse: the load, the report, view publishing, exploration."""
