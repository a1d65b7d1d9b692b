"""Per-group outlier detection using iterative sigma clipping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column
from forecourt.functions.money import to_cents
from forecourt.operators.joins import skew_join, union_all
from forecourt.sources.scratch import Stage, stages, stored

_MOMENT_COLUMNS = ("n", "total", "squares")

# Widen the bounds slightly so that rounding error cannot clip an amount exactly on a bound.
_TOLERANCE = 1e-13


def find_sigma_clipped_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    pass_col: str,
    sigma: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Return the rows removed by iterative sigma clipping, with the pass that removed each.

    Each pass removes rows more than ``sigma`` population standard deviations from the mean of
    their group's remaining rows. Extreme outliers inflate the standard deviation and mask smaller
    ones, which later passes detect.

    The input is scanned twice regardless of the number of passes. Each pass works on a histogram
    of distinct amounts and subtracts the clipped amounts from the group's exact sums. A group has
    converged once a pass removes nothing.
    """
    cents_df = df.withColumns(
        {"_group": F.struct(*group_cols), "_cents": to_cents(amount_col).cast("bigint")}
    )
    with stages(df.sparkSession) as stage:
        histogram = stage(
            cents_df.dropna(subset="_cents").groupBy("_group", "_cents").count()
        )
        bounds = stored(_compute_clipping_bounds(histogram, sigma, max_passes, stage))
    violated_bounds = F.filter("_steps", lambda step: ~_within(step.low, step.high))
    return (
        skew_join(
            cents_df, bounds, ["_group"], salt_by=["_cents", F.spark_partition_id()]
        )
        .filter(~_within("_low", "_high"))
        .select(*df.columns, F.array_min(violated_bounds)["number"].alias(pass_col))
    )


def _compute_clipping_bounds(
    histogram: DataFrame, sigma: float, max_passes: int, stage: Stage
) -> DataFrame:
    """Compute the per-pass and final bounds, in cents, for each group with outliers."""
    min_max = [F.min("_cents").alias("low"), F.max("_cents").alias("high")]
    moments = histogram.groupBy("_group").agg(*_sums(), *min_max)
    pass_bounds = []
    for pass_number in range(1, max_passes + 1):
        bounds = stage(_update_bounds(moments, sigma))
        pass_bounds.append(
            bounds.select("_group", F.lit(pass_number).alias("number"), "low", "high")
        )
        if bounds.isEmpty():
            break
        moments = _subtract_outliers(bounds, histogram)
    return (
        union_all(pass_bounds)
        .groupBy("_group")
        .agg(
            F.max("low").alias("_low"),
            F.min("high").alias("_high"),
            F.collect_list(F.struct("number", "low", "high")).alias("_steps"),
        )
    )


def _within(low: ColumnOrName, high: ColumnOrName) -> Column:
    return F.col("_cents").between(as_column(low), as_column(high))


def _sums(prefix: str = "") -> list[Column]:
    """Build histogram aggregates for the row count, exact sum and exact sum of squares."""
    value = F.col("_cents").cast("decimal(18,0)")
    frequency = F.col("count")
    sums = [
        F.sum(frequency),
        F.sum(value * frequency),
        F.sum(value * value * frequency),
    ]
    return [total.alias(prefix + name) for total, name in zip(sums, _MOMENT_COLUMNS)]


def _update_bounds(moments: DataFrame, sigma: float) -> DataFrame:
    """Tighten each group's bounds for one pass and drop groups whose bounds are unchanged.

    The sums are centred on the integer part of the mean before casting to double, so the bounds
    are independent of row order and avoid catastrophic cancellation.
    """
    n, total, sum_squares = map(F.col, _MOMENT_COLUMNS)
    centre = F.call_function("div", total, n)
    remainder = total % n
    offset = remainder.cast("double") / n
    variance = (sum_squares - centre * (total + remainder)).cast(
        "double"
    ) / n - offset * offset
    half_width = F.sqrt(F.greatest(variance, F.lit(0.0))) * (sigma * (1 + _TOLERANCE))
    return moments.select(
        "_group",
        *_MOMENT_COLUMNS,
        F.col("low").alias("old_low"),
        F.col("high").alias("old_high"),
        F.greatest(centre + F.ceil(offset - half_width), "low").alias("low"),
        F.least(centre + F.floor(offset + half_width), "high").alias("high"),
    ).filter((F.col("low") > F.col("old_low")) | (F.col("high") < F.col("old_high")))


def _subtract_outliers(bounds: DataFrame, histogram: DataFrame) -> DataFrame:
    """Subtract newly clipped rows from their group's sums, returning only the affected groups."""
    return (
        histogram.join(bounds, "_group")
        .filter(_within("old_low", "old_high") & ~_within("low", "high"))
        .groupBy("_group", *_MOMENT_COLUMNS, "low", "high")
        .agg(*_sums("removed_"))
        .withColumns(
            {name: F.col(name) - F.col(f"removed_{name}") for name in _MOMENT_COLUMNS}
        )
        .filter(F.col("n") > 0)
    )
