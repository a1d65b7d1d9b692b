"""Jobs that load the warehouse and build its derived tables."""
