"""Generate synthetic tables and warehouses for testing, with optional defect injection."""
