"""Data cleaning jobs that quarantine invalid rows and remove duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import definitions
from forecourt.operators.survivors import dedupe_by_key
from forecourt.session import run_concurrently
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.tables import CLEAN_ORDERS, ORDERS, QUARANTINED_ORDERS, SALES
from forecourt.sources.warehouse import Target, open_warehouse


def clean_service_orders(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Split orders into clean and quarantine tables, and return each order's validation result."""
    orders = Inputs(spark, source)[ORDERS]
    warehouse = open_warehouse(spark, target)
    classified = orders.withColumn("verdict", definitions.classify_order())
    outputs = {
        CLEAN_ORDERS: orders.filter(definitions.is_clean_order()),
        QUARANTINED_ORDERS: classified.filter(F.col("verdict") != "clean"),
    }
    clean, quarantined = run_concurrently(
        spark, lambda output: warehouse.replace(*output), outputs.items()
    )
    all_orders = clean.withColumn("verdict", F.lit("clean")).unionByName(quarantined)
    return all_orders.select("service_order_id", "csi_score", "total_usd", "verdict")


def deduplicate_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the latest row per sale ID, breaking ties by price, then other columns, all descending."""
    sales = Inputs(spark, source)[SALES]
    return dedupe_by_key(
        sales, ["sale_id"], ["sale_date", "sale_price_usd"], "source_rows"
    )
