"""Exact arithmetic on monetary amounts stored as doubles with at most two decimal places.

Floating-point sums depend on row order, so two runs could rank dealers differently or fail to
reconcile. Totals are computed as exact decimals and cast to double only for output.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column

_OPERAND_TYPE = "decimal(28,2)"


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents, returned as a double."""
    return F.rint(as_column(amount) * 100)


def money_difference(total: ColumnOrName, *parts: ColumnOrName) -> Column:
    """Subtract ``parts`` from ``total``, exact to the cent; null if any input is null."""
    diff_cents = to_cents(total)
    for part in parts:
        diff_cents = diff_cents - to_cents(part)
    return diff_cents / 100


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact decimal sum, ignoring nulls; null if all amounts are null.

    Whole dollars and remaining cents are summed separately. This keeps per-row arithmetic in
    64-bit integers, which is faster than wide decimals. A single integer sum of cents would
    overflow at a few trillion sales. The results are decimals, so re-aggregate them with ``sum``.
    """
    amount = as_column(amount)
    dollars = amount.cast("bigint")
    remaining_cents = to_cents(amount - dollars).cast("bigint")
    return F.sum(dollars) + F.sum(remaining_cents) * F.lit(Decimal("0.01"))


def to_usd(total: ColumnOrName) -> Column:
    """Cast an exact total to the nearest double."""
    return as_column(total).cast("double")


def to_usd_or_zero(total: ColumnOrName) -> Column:
    """Cast an exact total to the nearest double, replacing null with 0."""
    return F.zeroifnull(to_usd(total))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide two totals or counts exactly, rounding half away from zero.

    Returns null if the denominator is 0. Uses integer division to avoid rounding twice: double
    and decimal division both round, which can push a value just below the midpoint over it.
    """
    dividend = as_column(numerator).cast(_OPERAND_TYPE)
    divisor = F.nullifzero(as_column(denominator).cast(_OPERAND_TYPE))
    half_units = F.call_function("div", dividend * (2 * 10**places), divisor)
    rounded_units = F.call_function("div", half_units, F.lit(2)) + half_units % 2
    return rounded_units / 10**places


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(as_column(part).cast(_OPERAND_TYPE) * 100, total)


def margin_pct(revenue: ColumnOrName, cost: ColumnOrName) -> Column:
    """Return gross margin as a percentage of revenue; null if cost is null or revenue is 0."""
    return percent(as_column(revenue) - as_column(cost), revenue)


def growth_pct(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return percent change from ``previous`` to ``current``; null if ``previous`` is null or 0."""
    return percent(as_column(current) - as_column(previous), previous)
