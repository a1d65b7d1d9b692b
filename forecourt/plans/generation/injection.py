"""Inject known defects into source data to test data quality rules.

The results flag the affected rows, providing ground truth to compare with a rule's output.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.tables import DEALERS, INVENTORY, ORDERS, SALES
from forecourt.synthetic import defects
from forecourt.synthetic.retail import SEED


def inject_dealer_defects(spark: SparkSession, source: Source) -> DataFrame:
    """Inject missing regions, zero coordinates and duplicates into the dealer data."""
    return defects.damage_dealers(Inputs(spark, source)[DEALERS])


def inject_sales_defects(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Inject zero prices, orphan rows and duplicates into the sales data."""
    sales = Inputs(spark, source)[SALES].select(
        "sale_id", "sale_date", "dealer_id", "vin", "sale_price_usd", "vehicle_cost_usd"
    )
    return defects.damage_sales(sales, seed)


def inject_service_defects(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Inject inflated totals and out-of-range scores into the service orders."""
    return defects.inject_service_order_defects(
        Inputs(spark, source)[ORDERS], seed
    ).select(
        "service_order_id",
        "original_total_usd",
        "original_score",
        "total_usd",
        "csi_score",
        "total_inflated",
        "score_replaced",
    )


def inject_inventory_defects(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Inject recent movement dates for obsolete parts."""
    passthrough_cols = ["snapshot_date", "dealer_id", "part_number", "obsolete_flag"]
    inventory = Inputs(spark, source)[INVENTORY].select(
        *passthrough_cols, "last_movement_date"
    )
    return defects.damage_inventory(inventory, seed).select(
        *passthrough_cols,
        "original_movement_date",
        "last_movement_date",
        "date_replaced"
    )
