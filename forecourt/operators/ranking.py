"""Top-k ranking, percent of total and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName
from forecourt.functions.money import percent
from forecourt.sources.scratch import checkpoint


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. End ``order_by`` with a unique key to break ties.

    Each task keeps its local top ``k``, and only the global top ``k`` reach the ranking window.
    """
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)


def share_of_total(
    summary: DataFrame, total_col: str, group_col: str, share_col: str
) -> DataFrame:
    """Add each row's exact total as a percentage of its group's sum, for non-null group keys.

    Assumes few groups, each of any size. Group sums are looked up in a map because a window would
    shuffle an entire group to one task.
    """
    summary = checkpoint(summary)
    group_totals = (
        summary.dropna(subset=group_col)
        .groupBy(group_col)
        .agg(F.sum(total_col).alias(total_col))
    )
    totals_map = group_totals.agg(
        F.map_from_entries(F.collect_list(F.struct(group_col, total_col)))
    ).scalar()
    return summary.withColumn(
        share_col, percent(total_col, totals_map[F.col(group_col)])
    )


def range_partition(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort by ``order_by``, adding the partition ID as ``_slice``.

    ``_place`` increases by one per row within a partition. Range boundaries are sampled, so the
    result is checkpointed to keep the partitioning stable across downstream steps and retries.
    """
    partitioned = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return checkpoint(
        partitioned.sortWithinPartitions(*order_by).withColumns(position_cols)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], row_number_col: str, start: int = 1
) -> DataFrame:
    """Assign global row numbers by ``order_by`` without shuffling to a single partition."""
    partitioned = range_partition(df, order_by)
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    start_rows = accumulate((size for _, _, size in partition_stats), initial=start)
    offsets = {
        index: start_row - min_id
        for (index, min_id, _), start_row in zip(partition_stats, start_rows)
    }
    offset_array = F.lit(
        [offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)]
    )
    row_number = F.col("_place") + F.get(offset_array, "_slice")
    return partitioned.select(*df.columns, row_number.alias(row_number_col))
