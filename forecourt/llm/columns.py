"""Column expressions shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 byte sequences with U+FFFD. Nulls are preserved."""
    return F.make_valid_utf8(as_column(text).cast("string"))


def text_or_empty(text: ColumnOrName) -> Column:
    """Apply `sanitize_utf8` and replace nulls with an empty string."""
    return F.coalesce(sanitize_utf8(text), F.lit(""))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse runs of ASCII whitespace to a single space and trim both ends."""
    return F.trim(
        F.regexp_replace(text_or_empty(text), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )


def get_column_type(df: DataFrame, column: ColumnOrName) -> str:
    """Return a column's data type as a string for use in a DDL schema."""
    return df.select(column).schema[0].dataType.simpleString()
