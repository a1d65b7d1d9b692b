"""Parts inventory reports based on the latest snapshot for each dealer and part."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start, month_sequence
from forecourt.functions.money import to_cents, money_sum, to_usd_or_zero
from forecourt.functions.predicates import null_as_false
from forecourt.operators.marts import get_current_stock
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.tables import INVENTORY


def stock_reorder_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-obsolete parts below their reorder point, with the replenishment cost."""
    stock = get_current_stock(Inputs(spark, source)[INVENTORY].drop("part_category"))
    shortfall = F.col("reorder_point").cast("bigint") - F.col("on_hand_qty")
    return stock.filter(
        (shortfall > 0) & ~null_as_false(F.col("obsolete_flag"))
    ).select(
        "dealer_id",
        "part_number",
        "snapshot_date",
        "on_hand_qty",
        "reorder_point",
        shortfall.alias("shortfall_qty"),
        (shortfall * to_cents("unit_cost_usd") / 100).alias("shortfall_usd"),
    )


def stock_value_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Return each dealer's total and obsolete stock value, banded by days since last movement."""
    stock = get_current_stock(Inputs(spark, source)[INVENTORY].drop("part_category"))
    age_days = F.datediff("snapshot_date", "last_movement_date")
    age_band = (
        F.when(age_days <= 90, "up_to_90")
        .when(age_days <= 180, "91_to_180")
        .when(age_days <= 365, "181_to_365")
        .when(age_days > 365, "over_365")
        .otherwise("unknown")
    )
    stock_value = F.col("on_hand_qty") * F.col("unit_cost_usd")
    obsolete_value = F.when(F.col("obsolete_flag"), stock_value)
    return (
        stock.filter(F.col("on_hand_qty") > 0)
        .groupBy("dealer_id", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("part_count"),
            F.sum("on_hand_qty").alias("stock_qty"),
            to_usd_or_zero(money_sum(stock_value)).alias("stock_value_usd"),
            to_usd_or_zero(money_sum(obsolete_value)).alias("obsolete_value_usd"),
        )
    )


def month_end_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return month-end stock per dealer and category, forward-filling between snapshots.

    Only the latest snapshot in each month is kept, so a part's history has at most one row per
    month. The exploded months are partially aggregated in the task that generates them.
    """
    inventory = Inputs(spark, source)[INVENTORY]
    snapshots = inventory.withColumn("counted", month_start("snapshot_date"))
    monthly = get_current_stock(snapshots, within=["counted"])
    part_window = Window.partitionBy("dealer_id", "part_number").orderBy("counted")
    latest_month = F.array_max(month_sequence(inventory, "snapshot_date"))
    end_month = F.coalesce(
        F.add_months(F.lead("counted").over(part_window), -1), latest_month
    )
    quantity = F.greatest("on_hand_qty", F.lit(0))
    return (
        monthly.withColumn("last", end_month)
        .withColumn(
            "month",
            F.explode(F.sequence("counted", "last", F.expr("INTERVAL 1 MONTH"))),
        )
        .groupBy(F.last_day("month").alias("month_end"), "dealer_id", "part_category")
        .agg(
            F.count("*").alias("part_count"),
            F.count_if(F.col("counted") < F.col("month")).alias("carried_count"),
            F.sum(quantity).alias("stock_qty"),
            to_usd_or_zero(money_sum(quantity * F.col("unit_cost_usd"))).alias(
                "stock_value_usd"
            ),
        )
    )
