"""Aggregations of sales, service and inventory facts, shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt import definitions
from forecourt.functions.columns import ColumnOrName
from forecourt.functions.dates import month_start
from forecourt.functions.keys import sort_prefix
from forecourt.functions.money import (
    growth_pct,
    margin_pct,
    money_sum,
    rounded_ratio,
    to_usd,
    to_usd_or_zero,
)
from forecourt.operators.joins import null_safe_join, join_dimension
from forecourt.operators.timeseries import year_earlier

KPI_GRAIN = ["kpi_date", "country", "region"]

_RECOUNT_TIEBREAKERS = (
    "on_hand_qty",
    "reorder_point",
    "unit_cost_usd",
    "last_movement_date",
    "obsolete_flag",
)


def join_dealers(facts: DataFrame, dealers: DataFrame, *attributes: str) -> DataFrame:
    """Join the given dealer attributes to facts, dropping rows with unknown dealers."""
    return join_dimension(facts, dealers, ["dealer_id"], attributes)


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Keep the sales that are valid for reporting and add ``sale_month``."""
    return sales.filter(definitions.is_valid_sale()).withColumn(
        "sale_month", month_start("sale_date")
    )


def aggregate_sales(sales: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Compute exact ``revenue``, ``cost``, ``units_sold`` and ``sale_count`` per group.

    Column pruning skips the reads and aggregates for any totals the caller drops.
    """
    return sales.groupBy(*group_cols).agg(
        money_sum("sale_price_usd").alias("revenue"),
        money_sum("vehicle_cost_usd").alias("cost"),
        F.sum("units").alias("units_sold"),
        F.count("*").alias("sale_count"),
    )


def dealer_monthly_sales(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Compute revenue, units and margin of valid sales per dealer and month, with dealer attributes."""
    monthly = aggregate_sales(
        filter_valid_sales(sales), "dealer_id", "sale_month"
    ).select(
        "dealer_id",
        "sale_month",
        to_usd("revenue").alias("revenue_usd"),
        "units_sold",
        margin_pct("revenue", "cost").alias("gross_margin_pct"),
    )
    return join_dealers(monthly, dealers, "country", "city", "region", "oem_brand")


def aggregate_service_orders(orders: DataFrame) -> DataFrame:
    """Count all service orders and sum their recorded amounts per dealer ID, including unknown IDs."""
    return orders.groupBy("dealer_id").agg(
        F.count("*").alias("order_count"),
        to_usd(money_sum("parts_cost_usd")).alias("parts_usd"),
        to_usd(money_sum("labor_cost_usd")).alias("labor_usd"),
        to_usd(money_sum("total_usd")).alias("total_usd"),
    )


def dealer_satisfaction(orders: DataFrame) -> DataFrame:
    """Average the valid CSI scores per dealer as ``mean_score`` and the rounded ``csi_avg``."""
    return (
        orders.filter(~definitions.has_invalid_score())
        .groupBy("dealer_id")
        .agg(
            F.avg("csi_score").alias("mean_score"),
            rounded_ratio(F.sum("csi_score"), F.count("csi_score")).alias("csi_avg"),
        )
    )


def daily_sales_kpis(
    sales: DataFrame, dealers: DataFrame, growth: bool = False
) -> DataFrame:
    """Compute revenue, units and margin per day, country and region, without filtering on price.

    ``growth`` adds year-over-year revenue growth, which is not supported in streaming.
    """
    enriched = join_dealers(
        sales.filter(definitions.is_assigned_sale()), dealers, "country", "region"
    )
    totals = aggregate_sales(
        enriched.withColumnRenamed("sale_date", "kpi_date"), *KPI_GRAIN
    )
    measures = [
        to_usd_or_zero("revenue").alias("vehicle_revenue_usd"),
        F.zeroifnull("units_sold").alias("units_sold"),
        margin_pct("revenue", "cost").alias("gross_margin_pct"),
    ]
    if growth:
        prior_year_revenue = year_earlier("revenue", "kpi_date", ["country", "region"])
        totals = totals.withColumn("earlier", prior_year_revenue)
        measures.append(
            growth_pct(F.nullifzero("revenue"), "earlier").alias("yoy_growth_pct")
        )
    return totals.select(*KPI_GRAIN, *measures)


def daily_service_kpis(orders: DataFrame, dealers: DataFrame) -> DataFrame:
    """Compute labour and parts revenue, CSI and data quality counts per day, country and region.

    Orders of any status and out-of-range scores are included.
    """
    enriched = join_dealers(orders, dealers, "country", "region")
    return (
        enriched.withColumnRenamed("order_date", "kpi_date")
        .groupBy(*KPI_GRAIN)
        .agg(
            F.count("*").alias("order_count"),
            to_usd_or_zero(money_sum("labor_cost_usd")).alias("service_revenue_usd"),
            to_usd_or_zero(money_sum("parts_cost_usd")).alias("parts_revenue_usd"),
            rounded_ratio(F.sum("csi_score"), F.count("csi_score")).alias("csi_avg"),
            F.count_if(definitions.has_invalid_score()).alias("bad_scores"),
            F.count_if(definitions.total_mismatch()).alias("total_mismatches"),
        )
    )


def daily_kpis(
    sales: DataFrame,
    orders: DataFrame,
    dealers: DataFrame,
    merge_null_regions: bool = False,
) -> DataFrame:
    """Join sales and service KPIs by day, country and region.

    Null regions do not match by default, so their sales and service KPIs stay on separate rows.
    ``merge_null_regions`` combines them with a null-safe join.
    """
    sales_kpis = daily_sales_kpis(sales, dealers, growth=True)
    service_kpis = daily_service_kpis(orders, dealers)
    if merge_null_regions:
        joined = null_safe_join(sales_kpis, service_kpis, KPI_GRAIN)
    else:
        joined = sales_kpis.join(service_kpis, KPI_GRAIN, "full")
    return joined.select(
        *KPI_GRAIN,
        "vehicle_revenue_usd",
        "units_sold",
        "gross_margin_pct",
        "service_revenue_usd",
        "parts_revenue_usd",
        "csi_avg",
        "yoy_growth_pct",
    ).fillna(
        0,
        [
            "vehicle_revenue_usd",
            "units_sold",
            "service_revenue_usd",
            "parts_revenue_usd",
        ],
    )


def get_current_stock(inventory: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest inventory snapshot per dealer, part and any ``within`` columns.

    Same-day ties are broken conservatively: by the lowest value of each measure in turn, nulls last.
    """
    keys = ["dealer_id", "part_number", *within]
    measures = [
        *_RECOUNT_TIEBREAKERS,
        *inventory.drop(*keys, "snapshot_date", *_RECOUNT_TIEBREAKERS).columns,
    ]
    tiebreakers = [sort_key for name in measures for sort_key in (F.isnull(name), name)]
    latest = F.min(
        F.struct(-F.unix_date("snapshot_date"), *tiebreakers, "snapshot_date")
    ).alias("_best")
    values = (F.col("_best")[name].alias(name) for name in ("snapshot_date", *measures))
    return (
        inventory.groupBy(sort_prefix(*keys), *keys).agg(latest).select(*keys, *values)
    )
