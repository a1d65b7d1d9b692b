"""Customer value and service retention reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.functions.keys import is_usable_vin, normalize_vin
from forecourt.functions.money import to_cents, money_sum, to_usd, to_usd_or_zero
from forecourt.operators.marts import filter_valid_sales
from forecourt.operators.ranking import top_k_per_group
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.tables import CUSTOMERS, HEADERS, ITEMS, ORDERS, SALES


def service_retention(
    spark: SparkSession, source: Source, within_days: int = 365
) -> DataFrame:
    """Compute service retention and spend for ``within_days`` after first sale, by sale month.

    Both sides are aggregated before the join to limit skew: a VIN shared by a very large number
    of orders is reduced to one row per day.
    """
    inputs = Inputs(spark, source)
    vehicles = (
        _filter_valid_vins(filter_valid_sales(inputs[SALES]))
        .groupBy("vehicle")
        .agg(F.min("sale_date").alias("sold_on"))
    )
    visits = (
        _filter_valid_vins(inputs[ORDERS])
        .groupBy(F.col("vehicle").alias("serviced_vehicle"), "order_date")
        .agg(
            F.count("*").alias("visits"),
            F.sum(to_cents("total_usd").cast("bigint")).alias("cents"),
        )
    )
    in_period = F.datediff("order_date", "sold_on").between(1, within_days)
    per_vehicle = (
        vehicles.join(
            visits, (F.col("vehicle") == F.col("serviced_vehicle")) & in_period, "left"
        )
        .groupBy("vehicle", "sold_on")
        .agg(F.sum("visits").alias("visits"), F.sum("cents").alias("cents"))
    )
    return (
        per_vehicle.groupBy(month_start("sold_on").alias("sale_month"))
        .agg(
            F.count("*").alias("vehicles_sold"),
            F.count("visits").alias("vehicles_returned"),
            F.zeroifnull(F.sum("visits")).alias("visit_count"),
            to_usd_or_zero(F.sum("cents") / 100).alias("service_total_usd"),
        )
        .withColumn(
            "retention_rate", F.col("vehicles_returned") / F.col("vehicles_sold")
        )
    )


def top_customers_by_sales_org(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top ``k`` ERP customers by item value per client, sales organisation and year."""
    inputs = Inputs(spark, source)
    documents = (
        inputs[ITEMS].groupBy("mandt", "vbeln").agg(money_sum("netwr").alias("value"))
    )
    customers = (
        documents.join(
            inputs[HEADERS].filter(F.col("kunnr").isNotNull()), ["mandt", "vbeln"]
        )
        .groupBy("mandt", "vkorg", F.year("erdat").alias("document_year"), "kunnr")
        .agg(
            F.zeroifnull(F.sum("value")).alias("value"),
            F.count("*").alias("document_count"),
        )
    )
    top_customers = top_k_per_group(
        customers,
        ["mandt", "vkorg", "document_year"],
        [F.desc("value"), "kunnr"],
        k,
        "value_rank",
    )
    return top_customers.join(inputs[CUSTOMERS], ["mandt", "kunnr"], "left").select(
        F.col("mandt").alias("client"),
        F.col("vkorg").alias("sales_org"),
        "document_year",
        "value_rank",
        F.col("kunnr").alias("customer_id"),
        F.col("name1").alias("customer_name"),
        to_usd("value").alias("net_value_usd"),
        "document_count",
    )


def _filter_valid_vins(df: DataFrame) -> DataFrame:
    """Keep rows with a usable VIN and add the normalised VIN as ``vehicle``."""
    return df.filter(is_usable_vin("vin")).withColumn("vehicle", normalize_vin("vin"))
