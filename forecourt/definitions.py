"""Shared business rules that define valid sales, clean orders and data defects.

Reports, quality checks, streams and models all use these definitions to stay consistent.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions import predicates

# Sentinel dealer ID that the source systems use for "not assigned".
UNASSIGNED_DEALER_ID = 99999

# Valid range of customer satisfaction scores, and the alert threshold for a dealer's mean score.
MIN_SCORE = 1
MAX_SCORE = 5
TARGET_SCORE = 4.0

# A brand with fewer valid sales than this is probably misspelled or was imported by mistake.
MIN_BRAND_SALES = 10

# Flat workshop labor rate, in dollars per hour.
LABOR_RATE_USD = 45

# Obsolete parts should have no stock movements on or after this date.
RECENT_MOVEMENT_SINCE = date(2026, 6, 1)

# Jobs never read the system clock, so reruns are deterministic. They use this reporting date
# unless the caller overrides it.
REPORTING_DATE = date(2026, 7, 1)
REPORTING_TIME = datetime(2026, 7, 1, 12, tzinfo=UTC)


def is_assigned_sale() -> Column:
    """Check whether the sale has an assigned dealer ID, without verifying the dealer exists."""
    return F.col("dealer_id") != UNASSIGNED_DEALER_ID


def is_valid_sale() -> Column:
    """Check whether the sale has an assigned dealer ID and a positive price."""
    return is_assigned_sale() & (F.col("sale_price_usd") > 0)


def has_invalid_price() -> Column:
    """Check whether the sale price is null, zero or negative."""
    return predicates.is_non_positive_or_null("sale_price_usd")


def has_negative_margin() -> Column:
    """Check whether the vehicle cost exceeds the sale price."""
    return predicates.exceeds("vehicle_cost_usd", "sale_price_usd")


def is_orphan_sale(dealer_exists: Column) -> Column:
    """Check whether the sale has a non-null dealer ID with no matching dealer."""
    return F.col("dealer_id").isNotNull() & ~dealer_exists


def classify_sale(dealer_exists: Column) -> Column:
    """Return the sale's mart rejection reason (``no_dealer``, ``bad_price``), or ``accepted``."""
    has_dealer = predicates.null_as_false(dealer_exists & is_assigned_sale())
    return (
        F.when(~has_dealer, "no_dealer")
        .when(has_invalid_price(), "bad_price")
        .otherwise("accepted")
    )


def has_invalid_score() -> Column:
    """Check whether the order's satisfaction score is present but out of range."""
    return predicates.is_out_of_range("csi_score", MIN_SCORE, MAX_SCORE)


def total_mismatch() -> Column:
    """Check whether the order total differs from parts plus labor; null if any amount is null."""
    return predicates.has_sum_mismatch("total_usd", "parts_cost_usd", "labor_cost_usd")


def is_clean_order() -> Column:
    """Check whether the order's score and total are both present and valid."""
    return ~has_invalid_score() & ~total_mismatch()


def classify_order() -> Column:
    """Classify the order as ``clean``, ``bad_score``, ``bad_total`` or ``bad_both``."""
    has_valid_score = ~has_invalid_score()
    has_valid_total = ~total_mismatch()
    return (
        F.when(has_valid_score & has_valid_total, "clean")
        .when(has_valid_total, "bad_score")
        .when(has_valid_score, "bad_total")
        .otherwise("bad_both")
    )


def is_obsolete_with_recent_movement(since: date = RECENT_MOVEMENT_SINCE) -> Column:
    """Check whether a part marked obsolete had a stock movement on or after ``since``."""
    return predicates.is_flagged_but_recent(
        "obsolete_flag", "last_movement_date", since
    )


def is_missing_region() -> Column:
    """Check whether the dealer's region is null. An empty string does not count as missing."""
    return F.col("region").isNull()


def is_unlocated_dealer() -> Column:
    """Check whether the dealer's coordinates are (0, 0)."""
    return predicates.has_zero_coordinates("latitude", "longitude")
