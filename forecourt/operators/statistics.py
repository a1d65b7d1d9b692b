"""Exact statistics per group, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.money import to_cents
from forecourt.operators.joins import null_safe_join


def correlation(x_col: str, y_col: str) -> Column:
    """Build a Pearson correlation aggregate over non-null pairs; null if either column is constant."""
    both_not_null = F.col(x_col).isNotNull() & F.col(y_col).isNotNull()
    x = F.when(both_not_null, F.col(x_col))
    y = F.when(both_not_null, F.col(y_col))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def median_amount(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    median_col: str,
    band_cents: int = 10_000,
) -> DataFrame:
    """Compute the exact median of a monetary amount per group, ignoring nulls.

    Spark's built-in ``median`` collects all of a group's distinct values in one task. This instead
    counts rows per price band to find the one or two bands containing the median, then ranks only
    their values. Each band has at most ``band_cents`` distinct values.
    """
    histogram = (
        df.filter(F.col(amount_col).isNotNull())
        .groupBy(*group_cols, to_cents(amount_col).alias("_cents"))
        .agg(F.count("*").alias("_rows"))
        .withColumn("_band", F.floor(F.col("_cents") / band_cents))
    )
    group_window = Window.partitionBy(*group_cols)
    group_size = F.sum("_rows").over(group_window)
    bands = (
        histogram.groupBy(*group_cols, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumns(
            {
                "_before": F.sum("_rows").over(group_window.orderBy("_band"))
                - F.col("_rows"),
                "_lower_middle": F.shiftright(group_size + 1, 1),
                "_upper_middle": F.shiftright(group_size, 1) + 1,
            }
        )
    )
    contains_median = (F.col("_before") < F.col("_upper_middle")) & (
        F.col("_before") + F.col("_rows") >= F.col("_lower_middle")
    )
    band_window = Window.partitionBy(*group_cols, "_band").orderBy("_cents")
    middle_values = (
        null_safe_join(
            histogram,
            bands.filter(contains_median).drop("_rows"),
            [*group_cols, "_band"],
            "inner",
        )
        .withColumn(
            "_before",
            F.col("_before") + F.sum("_rows").over(band_window) - F.col("_rows"),
        )
        .filter(contains_median)
    )
    return middle_values.groupBy(*group_cols).agg(
        (F.avg("_cents") / 100).alias(median_col)
    )
