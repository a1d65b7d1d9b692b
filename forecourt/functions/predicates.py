"""Generic row-level data quality predicates.

Each predicate is true for rows that violate the rule. Unless documented otherwise, they follow
SQL null semantics: a null input yields null and does not flag the row.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column
from forecourt.functions.money import money_difference


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def has_sum_mismatch(total: ColumnOrName, *parts: ColumnOrName) -> Column:
    """Check whether the total differs from the sum of its parts by at least one cent."""
    return money_difference(total, *parts) != 0


def is_out_of_range(value: ColumnOrName, low: float, high: float) -> Column:
    """Check whether the value is outside the inclusive range."""
    value = as_column(value)
    return (value < low) | (value > high)


def is_non_positive_or_null(value: ColumnOrName) -> Column:
    """Check whether the value is null, zero or negative."""
    value = as_column(value)
    return value.isNull() | (value <= 0)


def exceeds(value: ColumnOrName, limit: ColumnOrName) -> Column:
    """Check whether ``value`` is strictly greater than ``limit``."""
    return as_column(value) > as_column(limit)


def is_flagged_but_recent(
    flag_col: ColumnOrName, date_col: ColumnOrName, since: date
) -> Column:
    """Check whether a row flagged as obsolete has a date on or after ``since``."""
    return as_column(flag_col) & (as_column(date_col) >= F.lit(since))


def has_zero_coordinates(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether the coordinates are exactly (0, 0), which indicates failed geocoding."""
    return (as_column(latitude) == 0) & (as_column(longitude) == 0)
