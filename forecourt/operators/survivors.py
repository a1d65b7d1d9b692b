"""Deterministic deduplication and numbering of duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName
from forecourt.functions.keys import sort_prefix
from forecourt.session import shuffle_partitions


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = (),
    count_col: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls rank lowest.

    The remaining columns break ties, so the result is independent of row order. Aggregating
    instead of using a window means each task shuffles one candidate per key, even for hot keys.
    ``count_col`` names an optional column with the number of input rows per key.
    """
    order_names = [item for item in order_by if isinstance(item, str)]
    sort_keys = [
        item if isinstance(item, str) else item.alias(f"_preference_{index}")
        for index, item in enumerate(order_by)
    ]
    tiebreakers = [
        name for name in df.columns if name not in keys and name not in order_names
    ]
    deduped = df.groupBy(sort_prefix(*keys), *keys).agg(
        F.max(F.struct(*sort_keys, *tiebreakers)).alias("_best"),
        F.count("*").alias("_rows"),
    )
    columns = [
        name if name in keys else F.col("_best")[name].alias(name)
        for name in df.columns
    ]
    counts = [F.col("_rows").alias(count_col)] if count_col else []
    return deduped.select(*columns, *counts)


def number_copies(
    df: DataFrame, index_col: str, chunk_size: int = 100_000, least_copies: int = 1
) -> DataFrame:
    """Return rows that occur at least ``least_copies`` times, numbering the occurrences from 0.

    Duplicates are counted before the shuffle and exploded after it. Heavily duplicated rows are
    exploded in chunks of ``chunk_size``, distributed across the cluster.
    """
    occurrences = F.col("_copies")
    chunk_start = F.col("_first")
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    counts = counts.filter(occurrences >= least_copies)
    single_chunk = counts.filter(occurrences <= chunk_size).withColumn(
        "_first", F.lit(0)
    )
    multi_chunk = (
        counts.filter(occurrences > chunk_size)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), occurrences - 1, F.lit(chunk_size))),
        )
        .repartition(shuffle_partitions(df.sparkSession))
    )
    indices = F.sequence(
        chunk_start, F.least(chunk_start + chunk_size, occurrences) - 1
    )
    return single_chunk.unionByName(multi_chunk).select(
        *df.columns, F.explode(indices).alias(index_col)
    )
