"""Combined sales and service history, with one row per vehicle."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.keys import is_usable_vin, normalize_vin
from forecourt.functions.money import money_sum, to_usd_or_zero
from forecourt.functions.predicates import null_as_false
from forecourt.operators.marts import filter_valid_sales
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.tables import ORDERS, SALES, VEHICLE_HISTORY
from forecourt.sources.warehouse import Target, open_warehouse


def vehicle_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Overwrite the per-vehicle sales and service history, flagging inconsistent records.

    Both sides are aggregated to one row per VIN before the join. Only distinct order dates are
    collected, which limits task memory even when a VIN has many orders.
    """
    inputs = Inputs(spark, source)
    sales = _group_by_vehicle(filter_valid_sales(inputs[SALES])).agg(
        F.count_distinct("sale_id").alias("sale_count"),
        F.min("sale_date").alias("first_sale_date"),
        (F.min("oem_brand") != F.max("oem_brand")).alias("brand_conflict"),
    )
    visits = _group_by_vehicle(inputs[ORDERS]).agg(
        F.count("*").alias("visit_count"),
        money_sum("total_usd").alias("total"),
        F.max(F.struct("order_date", "service_order_id", "dealer_id")).alias("last"),
        F.sort_array(F.collect_set("order_date")).alias("days"),
    )
    gaps = F.transform("days", lambda day, i: F.datediff(day, F.get("days", i - 1)))
    same_day_gap = F.when(F.col("visit_count") > 1, 0)
    history = sales.join(visits, "vin", "full").select(
        "vin",
        F.zeroifnull("sale_count").alias("sale_count"),
        "first_sale_date",
        F.zeroifnull("visit_count").alias("visit_count"),
        to_usd_or_zero("total").alias("service_total_usd"),
        F.col("last.order_date").alias("last_visit_date"),
        F.col("last.dealer_id").alias("last_dealer_id"),
        F.coalesce(F.array_max(gaps), same_day_gap).alias("longest_gap_days"),
        null_as_false(F.get("days", 0) < F.col("first_sale_date")).alias(
            "serviced_before_sale"
        ),
        null_as_false(F.col("brand_conflict")).alias("brand_conflict"),
    )
    return open_warehouse(spark, target).replace(VEHICLE_HISTORY, history)


def _group_by_vehicle(df: DataFrame) -> GroupedData:
    return df.filter(is_usable_vin("vin")).groupBy(normalize_vin("vin").alias("vin"))
