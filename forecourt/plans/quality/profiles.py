"""Data profiling and summary statistics for the source tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import definitions
from forecourt.functions.dates import month_start
from forecourt.operators.joins import null_safe_join, union_all
from forecourt.operators.layout import for_sketching
from forecourt.operators.marts import join_dealers
from forecourt.operators.metrics import grain_name
from forecourt.operators.profiling import (
    approximate_profile,
    distinct_sketch,
    exact_profile,
)
from forecourt.operators.statistics import correlation, median_amount
from forecourt.plans.reports.sales import sales_with_country
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.tables import DEALERS, ORDERS, SOURCE_TABLES

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def service_order_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null count, exact distinct count and range of each service order column."""
    return exact_profile(Inputs(spark, source)[ORDERS])


def approx_warehouse_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return null and approximate distinct counts for each column of the eight source tables."""
    inputs = Inputs(spark, source)
    return union_all(
        approximate_profile(inputs[table]).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in SOURCE_TABLES
    )


def service_cost_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics and correlations for clean order totals per service type."""
    orders = Inputs(spark, source)[ORDERS].filter(definitions.is_clean_order())
    stats = orders.groupBy("service_type").agg(
        F.count("*").alias("order_count"),
        F.avg("total_usd").alias("mean_total_usd"),
        F.stddev_samp("total_usd").alias("stddev_total_usd"),
        correlation("total_usd", "labor_hours").alias("hours_correlation"),
        correlation("total_usd", "parts_cost_usd").alias("parts_correlation"),
    )
    medians = median_amount(orders, ["service_type"], "total_usd", "median_total_usd")
    return null_safe_join(stats, medians, ["service_type"], "inner").select(
        "service_type",
        "order_count",
        "mean_total_usd",
        "median_total_usd",
        "stddev_total_usd",
        "hours_correlation",
        "parts_correlation",
    )


def approx_sales_quantiles(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Estimate price and delivery time quantiles of valid sales per country and segment."""
    # Double the nominal accuracy to allow for error from merging many per-task summaries.
    probabilities = list(QUANTILES.values())
    accuracy = math.ceil(2 / rank_error)
    measures = [
        F.struct(
            F.lit(name).alias("measure_name"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, accuracy
            ).alias("estimates"),
        )
        for name in ["sale_price_usd", "days_to_deliver"]
    ]
    return (
        for_sketching(sales_with_country(Inputs(spark, source)))
        .groupBy("country", "segment")
        .agg(F.array(*measures).alias("measures"))
        .select("country", "segment", F.inline("measures"))
        .filter(F.col("value_count") > 0)
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def approx_vehicles_serviced(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct vehicles serviced by country and month, by country, and overall.

    Rollup rows merge the monthly HyperLogLog sketches, so vehicles are not double-counted.
    """
    inputs = Inputs(spark, source)
    orders = inputs[ORDERS].filter(F.col("vin").isNotNull())
    dimensions = {"country": "country", "order_month": "month"}
    return (
        for_sketching(join_dealers(orders, inputs[DEALERS], "country"))
        .groupBy("country", month_start("order_date").alias("order_month"))
        .agg(F.count("*").alias("orders"), distinct_sketch("vin").alias("vehicles"))
        .rollup(*dimensions)
        .agg(
            grain_name(dimensions).alias("grain"),
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("approx_vehicles"),
        )
        .select("grain", *dimensions, "order_count", "approx_vehicles")
    )
