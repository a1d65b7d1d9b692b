"""Process a change data capture (CDC) feed with late, duplicate and out-of-order events.

A feed has the columns ``change_id``, ``changed_at`` and ``change_type``, followed by the row's full
after-image. Changes are ordered by event time and then by id, never by arrival order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.keys import sort_prefix
from forecourt.operators.joins import fits_broadcast
from forecourt.operators.ranking import range_partition
from forecourt.operators.survivors import dedupe_by_key
from forecourt.session import shuffle_partitions
from forecourt.sources.scratch import stored

CHANGE_ORDER = ["changed_at", "change_id"]


def is_delete() -> Column:
    """Return whether a change is a delete. False for snapshot rows, whose change type is null."""
    return F.col("change_type").eqNullSafe("D")


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key. Changes supersede snapshot rows, which lack a timestamp."""
    return dedupe_by_key(changes, keys, CHANGE_ORDER)


def merge_latest_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``changes`` into ``target``, which has one row per key, keeping each key's latest row.

    Only target rows with a matching change are sorted or shuffled, provided that the changed keys
    pass the broadcast size check or that ``target`` is bucketed by key.
    """
    changed_keys = changes.select(*keys)
    changed_keys = changed_keys.distinct().hint(
        "broadcast" if fits_broadcast(changed_keys) else "shuffle_hash"
    )
    matched = target.join(changed_keys, list(keys), "left_semi")
    unmatched = target.join(changed_keys, list(keys), "left_anti")
    return get_latest_changes(changes.unionByName(matched), keys).unionByName(unmatched)


def get_unapplied_changes(
    changes: DataFrame, applied: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest change per key, unless ``applied`` already has it or a newer one."""
    position = F.struct(*CHANGE_ORDER)
    return (
        get_latest_changes(changes, keys)
        .join(applied.select(*keys, position.alias("_applied")), list(keys), "left")
        .filter(F.col("_applied").isNull() | (position > F.col("_applied")))
        .select(*changes.columns)
    )


def build_version_history(
    snapshot: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = 250_000,
) -> DataFrame:
    """Build an SCD Type 2 history with ``version_no``, ``valid_from`` and ``valid_to``.

    The snapshot row comes first and has a null ``valid_from``. A delete closes a version without
    opening a new one. Skewed keys with more than ``rows_per_task`` changes are range-partitioned by
    time, versioned in parallel and recombined, so no single task holds a skewed key's full history.
    """
    events = snapshot.unionByName(changes.distinct(), allowMissingColumns=True)
    skewed_keys = changes.groupBy(*keys).count().filter(F.col("count") > rows_per_task)
    if skewed_row_count := skewed_keys.agg(F.sum("count")).first()[0]:
        skewed_keys = stored(skewed_keys.select(*keys))
        non_skewed_versions = _assign_versions(
            events.join(skewed_keys, list(keys), "left_anti"), keys
        )
        skewed_events = events.join(skewed_keys, list(keys), "left_semi")
        max_slices = 4 * shuffle_partitions(changes.sparkSession)
        num_slices = min(math.ceil(skewed_row_count / rows_per_task), max_slices)
        versions = non_skewed_versions.unionByName(
            _assign_versions_in_slices(skewed_events, keys, num_slices)
        )
    else:
        versions = _assign_versions(events, keys)
    return (
        versions.filter(~is_delete())
        .withColumnRenamed("changed_at", "valid_from")
        .withColumn("_is_current", F.col("valid_to").isNull())
        .drop("change_type")
    )


def _assign_versions(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Number each group's versions and set ``valid_to`` to the time of the group's next event."""
    window = Window.partitionBy("_prefix", *group_cols).orderBy(*CHANGE_ORDER)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    version_cols = {
        "version_no": F.count_if(~is_delete()).over(running_window),
        "valid_to": F.lead("changed_at").over(window),
    }
    return (
        events.withColumn("_prefix", sort_prefix(*group_cols))
        .withColumns(version_cols)
        .drop("_prefix")
    )


def _assign_versions_in_slices(
    events: DataFrame, keys: Sequence[str], num_slices: int
) -> DataFrame:
    """Assign versions per slice, then adjust ``version_no`` and ``valid_to`` across boundaries."""
    sliced = range_partition(events, [*keys, *CHANGE_ORDER], num_slices)
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    boundaries = (
        sliced.groupBy(*slice_keys)
        .agg(
            F.count_if(~is_delete()).alias("versions"),
            F.min("changed_at").alias("start"),
        )
        .select(
            *slice_keys,
            (F.sum("versions").over(slice_window) - F.col("versions")).alias(
                "_versions_before"
            ),
            F.lead("start").over(slice_window).alias("_next_start"),
        )
    )
    return (
        _assign_versions(sliced, slice_keys)
        .join(boundaries, slice_keys)
        .select(
            *events.columns,
            (F.col("version_no") + F.col("_versions_before")).alias("version_no"),
            F.coalesce("valid_to", "_next_start").alias("valid_to"),
        )
    )
