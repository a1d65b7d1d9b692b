"""Detect, measure and diagnose data quality issues."""
