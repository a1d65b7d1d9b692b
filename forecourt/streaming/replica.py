"""A merge-on-read replica of the ERP items, maintained from the CDC feed.

The replica is bucketed by item key. It holds one compacted *base* row per item, and batches append
*delta* rows to the same buckets. An item's latest row is its current state, so reads merge base
and delta rows bucket by bucket without shuffling unchanged rows. Deltas are compacted once they
exceed a fraction of the base row count, which keeps the amortized cost per change constant.

Deletes are kept as tombstones, so an older change that arrives late cannot restore an item. Keeping
the latest change per key is order-independent and idempotent, so replays are safe.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forecourt.operators.changes import (
    get_latest_changes,
    is_delete,
    merge_latest_changes,
)
from forecourt.operators.documents import ITEM_KEY
from forecourt.sources.inputs import Inputs, Source, inline_table
from forecourt.sources.tables import ITEM_CHANGES, ITEM_REPLICA, ITEMS
from forecourt.sources.warehouse import Target, Warehouse, open_warehouse
from forecourt.streaming.runner import run_available_now, build_checkpointed_writer

_ROWS_PER_BUCKET = 2_000_000


class ItemReplica:
    """An item replica, compacted when its delta-to-base row ratio exceeds ``compaction_ratio``."""

    def __init__(self, warehouse: Warehouse, compaction_ratio: float = 0.1):
        self.warehouse = warehouse
        self._fold_share = compaction_ratio
        self._settled_rows: int | None = None

    def start_from(self, items: DataFrame) -> None:
        """Bootstrap the replica from a snapshot of the items, or refresh it if it exists."""
        if self.warehouse.exists(ITEM_REPLICA):
            self.warehouse.refresh(ITEM_REPLICA)
        else:
            empty_changes = inline_table(self.warehouse.spark, [], ITEM_CHANGES.schema)
            self._settle(
                empty_changes.unionByName(items, allowMissingColumns=True),
                items.count(),
            )

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch of changes to the replica, compacting it if needed."""
        base_df, delta_df = self._settled_and_added()
        if self._settled_rows is None:
            self._settled_rows = base_df.count()
        pending_df = delta_df.unionByName(changes)
        if (
            pending_count := pending_df.count()
        ) > self._fold_share * self._settled_rows:
            compacted_df = merge_latest_changes(base_df, pending_df, ITEM_KEY)
            self._settle(compacted_df, self._settled_rows + pending_count)
        else:
            latest_df = get_latest_changes(changes, ITEM_KEY)
            self.warehouse.append(
                ITEM_REPLICA, latest_df.withColumn("_is_settled", F.lit(False))
            )

    def items(self) -> DataFrame:
        """Return the current state of each non-deleted item, with its ``last_change_id``."""
        latest_df = merge_latest_changes(*self._settled_and_added(), ITEM_KEY).filter(
            ~is_delete()
        )
        return latest_df.select(
            *ITEMS.columns, F.col("change_id").alias("last_change_id")
        )

    def _settled_and_added(self) -> tuple[DataFrame, DataFrame]:
        """Return base and delta rows. No file mixes them, so Parquet stats allow data skipping."""
        df = self.warehouse.read(ITEM_REPLICA)
        is_base = F.col("_is_settled")
        return df.filter(is_base).drop("_is_settled"), df.filter(~is_base).drop(
            "_is_settled"
        )

    def _settle(self, df: DataFrame, max_rows: int) -> None:
        """Overwrite the replica with new base rows. The bucket count doubles as its size does."""
        num_buckets = max(
            ITEM_REPLICA.buckets, 1 << (max_rows // _ROWS_PER_BUCKET).bit_length()
        )
        base_df = df.withColumn("_is_settled", F.lit(True))
        self.warehouse.replace(replace(ITEM_REPLICA, buckets=num_buckets), base_df)
        self._settled_rows = None


def build_replica_writer(changes: DataFrame, replica: ItemReplica) -> DataStreamWriter:
    """Build a writer that applies each micro-batch of a CDC stream to the replica."""
    writer = build_checkpointed_writer(changes, replica.warehouse, ITEM_REPLICA)
    return writer.foreachBatch(lambda batch_df, _batch_id: replica.apply(batch_df))


def stream_item_replica(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    files_per_batch: int | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Apply newly arrived changes to the ERP item replica and return the current items."""
    changes = Inputs(spark, feed or source).stream(ITEM_CHANGES, files_per_batch)
    replica = ItemReplica(open_warehouse(spark, target))
    replica.start_from(Inputs(spark, source)[ITEMS])
    run_available_now(build_replica_writer(changes, replica))
    return replica.items()
