"""Helpers for resolving column arguments and generating unique column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Column expressions are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no column in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
