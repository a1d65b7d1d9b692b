"""Synthetic test data generation at any scale, with injection of known defects."""
