"""Calendar arithmetic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def date_to_int(date_col: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer, so subtracting 10000 goes back one calendar year."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_sequence(df: DataFrame, date_col: str) -> Column:
    """Return an array of month start dates spanning ``date_col``; null if there are no dates."""
    first_month = month_start(F.min(date_col))
    last_month = month_start(F.max(date_col))
    return df.agg(
        F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    ).scalar()
