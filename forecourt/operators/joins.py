"""Join helpers that handle duplicate dimension rows, null keys and data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, unique_column_name
from forecourt.functions.keys import sort_prefix
from forecourt.operators.survivors import dedupe_by_key
from forecourt.session import shuffle_partitions

# A key is hot if it has at least this fraction of the rows, so there are at most 200 hot keys.
# Adaptive query execution (AQE) handles the remaining skew.
_HOT_KEY_FRACTION = 0.005

# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the file-based size estimate of ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    salt_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Perform a many-to-one join whose left side may be skewed.

    The right side is broadcast if it fits the threshold. If the left keys fit, a plain join is used.
    Otherwise one pass over the key columns finds the hot keys. Their left rows are salted across all
    shuffle partitions, and only the matching right rows are replicated. If ``left`` is expensive
    to compute, pass a cheaper DataFrame with the same keys as ``keys_from``. The salt is a hash of
    ``salt_by``, or of the whole row by default.
    """
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys), how)
    keys_from = left if keys_from is None else keys_from
    if fits_broadcast(keys_from.select(*keys)):
        return left.join(right, list(keys), how)
    key_hash = sort_prefix(*keys)
    key_hashes = keys_from.select(key_hash.alias("key"))
    if not (hot_keys := _find_hot_keys(key_hashes)):
        return left.join(right, list(keys), how)
    is_hot = key_hash.isin(hot_keys)
    salt_count = _SALTS_PER_PARTITION * shuffle_partitions(left.sparkSession)
    salt_buckets = F.when(is_hot, salt_count).otherwise(1)
    salt = F.pmod(F.hash(*(salt_by or ["*"])), salt_buckets)
    salted_key = unique_column_name(left, "_slot")
    salted = left.withColumn(salted_key, key_hash.bitwiseXOR(salt))
    replicated = right.withColumn(
        salted_key, F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    ).withColumn(salted_key, key_hash.bitwiseXOR(F.col(salted_key)))
    return salted.join(replicated, [salted_key, *keys], how).drop(salted_key)


def select_for_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], *values: Column
) -> DataFrame:
    """Select the keys and ``values`` of rows whose key is in ``keys_df``, a table of unique keys.

    If ``keys_df`` can be broadcast, values are computed only for matching rows. Otherwise only keys
    and values are shuffled. Salting by input partition ID distributes even exact duplicates.
    """
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), list(keys), "left_semi").select(
            *keys, *values
        )
    return skew_join(
        df.select(*keys, *values), keys_df, keys, salt_by=[F.spark_partition_id()]
    )


def _find_hot_keys(key_hashes: DataFrame) -> list[int]:
    """Return the ``key`` values whose estimated frequency reaches the hot key threshold.

    The fixed-size sketch never undercounts, and its error is a fraction of the threshold.
    """
    max_keys = round(1 / _HOT_KEY_FRACTION)
    top_keys, total = key_hashes.selectExpr(
        f"approx_top_k(key, {max_keys}, {20 * max_keys})", "count(*)"
    ).first()
    return [
        entry["item"]
        for entry in top_keys or ()
        if entry["count"] >= _HOT_KEY_FRACTION * total
    ]


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join dimension attributes to facts, deduplicating the dimension to prevent fan-out.

    The dimension is broadcast if it fits the threshold. Otherwise both sides are shuffled, and
    AQE splits the skewed partitions.
    """
    projected = dimension.select(*keys, *attributes)
    deduped = dedupe_by_key(projected, keys)
    lookup = F.broadcast(deduped) if fits_broadcast(projected) else deduped
    return facts.join(lookup, list(keys), how).select(*facts.columns, *attributes)


def flag_matched_keys(
    child_df: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    flag_col: str = "is_known",
) -> DataFrame:
    """Add a boolean column indicating whether the key exists in ``parent_df``; false for null keys."""
    joined = join_dimension(
        child_df,
        parent_df.select(*keys, F.lit(True).alias(flag_col)),
        keys,
        [flag_col],
        "left",
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def find_orphan_rows(
    child_df: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    include_null_keys: bool = False,
) -> DataFrame:
    """Return child rows with no matching parent. Rows with null keys are excluded by default."""
    candidates = child_df if include_null_keys else child_df.dropna(subset=list(keys))
    return candidates.join(parent_df.select(*keys), list(keys), "left_anti").select(
        *child_df.columns
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join two aggregated DataFrames on nullable keys using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    merged = joined.withColumns(
        {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
    )
    return merged.drop(*right_keys.values())
