"""Exactly-once sales ingestion that handles duplicate and late-arriving records.

Streaming ``dropDuplicates`` would have to keep every sale ever seen in its state. Instead, each
batch is deduplicated against the stored sales for the same dates, and only new rows are appended.
This also makes replaying a batch after a crash idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forecourt import definitions
from forecourt.functions.dates import month_start
from forecourt.functions.keys import row_digest
from forecourt.functions.money import money_sum, to_usd_or_zero
from forecourt.operators.joins import flag_matched_keys, select_for_keys
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.scratch import Stage, stages
from forecourt.sources.tables import ACCEPTED_SALES, DEALERS, QUARANTINED_SALES, SALES
from forecourt.sources.warehouse import Target, Warehouse, open_warehouse
from forecourt.streaming.runner import run_available_now, build_checkpointed_writer


def build_sales_writer(
    sales: DataFrame, dealers: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that deduplicates sales and accepts or quarantines each by its verdict."""
    classified_df = _classify(sales, dealers)
    warehouse.prepare(ACCEPTED_SALES, classified_df.drop("verdict").schema)
    warehouse.prepare(QUARANTINED_SALES, classified_df.schema)
    writer = build_checkpointed_writer(sales, warehouse, ACCEPTED_SALES)
    return writer.foreachBatch(
        lambda batch_df, _batch_id: ingest_batch(batch_df, dealers, warehouse)
    )


def ingest_batch(batch_df: DataFrame, dealers: DataFrame, warehouse: Warehouse) -> None:
    """Append the sales in a micro-batch that have not been ingested yet."""
    with stages(warehouse.spark) as stage:
        incoming_df = stage(_classify(batch_df.distinct(), dealers))
        new_df = _filter_new_sales(incoming_df, warehouse, stage)
        is_accepted = F.col("verdict") == "accepted"
        warehouse.append(ACCEPTED_SALES, new_df.filter(is_accepted))
        warehouse.append(QUARANTINED_SALES, new_df.filter(~is_accepted))


def read_ingested_sales(warehouse: Warehouse) -> DataFrame:
    """Return all accepted and quarantined sales with their verdicts."""
    accepted_df = warehouse.read(ACCEPTED_SALES).withColumn(
        "verdict", F.lit("accepted")
    )
    return accepted_df.unionByName(warehouse.read(QUARANTINED_SALES))


def stream_sales_intake(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    files_per_batch: int | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Ingest new sales, then aggregate all ingested sales by date and verdict."""
    sales = Inputs(spark, feed or source).stream(SALES, files_per_batch)
    warehouse = open_warehouse(spark, target)
    run_available_now(
        build_sales_writer(sales, Inputs(spark, source)[DEALERS], warehouse)
    )
    return (
        read_ingested_sales(warehouse)
        .groupBy("sale_date", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            to_usd_or_zero(money_sum("sale_price_usd")).alias("amount_usd"),
        )
    )


def _filter_new_sales(
    incoming_df: DataFrame, warehouse: Warehouse, stage: Stage
) -> DataFrame:
    """Drop incoming sales that duplicate a stored sale, regardless of its verdict.

    Only IDs and dates are joined, and only for the dates in the batch. In the rare case that an ID
    already exists, full-row digests are compared. Full stored rows are never shuffled.
    """
    if not any(map(warehouse.partitions, [ACCEPTED_SALES, QUARANTINED_SALES])):
        return incoming_df
    existing_df = read_ingested_sales(warehouse)
    join_keys = ["sale_id", "sale_date"]
    incoming_keys = stage(incoming_df.select(*join_keys).distinct())
    matched_keys = stage(
        select_for_keys(
            existing_df.filter(_sale_date_filter(incoming_keys)),
            incoming_keys,
            join_keys,
        ).distinct()
    )
    if matched_keys.isEmpty():
        return incoming_df
    digest = row_digest(incoming_df.drop("verdict", "sale_month")).alias("_digest")
    existing_digests = stage(
        select_for_keys(
            existing_df.filter(_sale_date_filter(matched_keys)),
            matched_keys,
            join_keys,
            digest,
        )
    )
    new_df = incoming_df.select("*", digest).join(
        existing_digests, "_digest", "left_anti"
    )
    return stage(new_df.drop("_digest"))


def _sale_date_filter(sales: DataFrame) -> Column:
    """Build a filter on the dates in ``sales``, including their months for partition pruning."""
    days = sales.agg(F.collect_set("sale_date")).first()[0]
    months = {day.replace(day=1) for day in days}
    return F.col("sale_month").isin(months) & F.col("sale_date").isin(days)


def _classify(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    return flag_matched_keys(sales, dealers, ["dealer_id"]).select(
        *sales.columns,
        definitions.classify_sale(F.col("is_known")).alias("verdict"),
        month_start("sale_date").alias("sale_month"),
    )
