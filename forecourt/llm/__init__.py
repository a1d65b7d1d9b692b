"""Operators that prepare text for training language models.

Each operator takes DataFrames and returns a DataFrame. `queries` applies them to the tables in a
directory. Nothing else in the library depends on this package.
"""
