"""Dealer-level reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt import definitions
from forecourt.functions.money import money_sum, to_usd, to_usd_or_zero
from forecourt.operators.marts import aggregate_sales, filter_valid_sales, join_dealers
from forecourt.operators.survivors import dedupe_by_key
from forecourt.sources.exports import export_report, read_csv_export
from forecourt.sources.folders import Folder
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.scratch import scratch_root
from forecourt.sources.tables import DEALERS, ORDERS, SALES


def dealer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each dealer's sales, service and satisfaction metrics and in-country revenue rank."""
    inputs = Inputs(spark, source)
    dealers = dedupe_by_key(
        inputs[DEALERS].select("dealer_id", "country"), ["dealer_id"]
    )
    sales_metrics = aggregate_sales(filter_valid_sales(inputs[SALES]), "dealer_id")
    service_metrics = (
        inputs[ORDERS]
        .groupBy("dealer_id")
        .agg(
            F.count("*").alias("order_count"),
            money_sum("total_usd").alias("service_total"),
            F.avg(F.when(~definitions.has_invalid_score(), F.col("csi_score"))).alias(
                "csi_avg"
            ),
        )
    )
    rank_window = Window.partitionBy("country").orderBy(F.zeroifnull("revenue").desc())
    return (
        dealers.join(sales_metrics, "dealer_id", "left")
        .join(service_metrics, "dealer_id", "left")
        .select(
            "dealer_id",
            "country",
            to_usd_or_zero("revenue").alias("revenue_usd"),
            F.zeroifnull("units_sold").alias("units_sold"),
            F.zeroifnull("order_count").alias("order_count"),
            to_usd_or_zero("service_total").alias("service_total_usd"),
            "csi_avg",
            F.rank().over(rank_window).alias("country_rank"),
        )
    )


def dealer_yearly_sales(sales: DataFrame, dealers: DataFrame) -> DataFrame:
    """Aggregate units and revenue of valid sales per known dealer and year."""
    yearly = aggregate_sales(
        filter_valid_sales(sales), "dealer_id", F.year("sale_date").alias("sale_year")
    )
    dealer_cols = ["dealer_name", "country", "region"]
    return join_dealers(yearly, dealers, *dealer_cols).select(
        "dealer_id",
        "sale_year",
        *dealer_cols,
        "units_sold",
        to_usd("revenue").alias("revenue_usd")
    )


def export_dealer_report(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Export yearly dealer sales as CSV and Parquet, and return the rows read back from the CSV.

    Files are written to ``<folder>/csv`` and ``<folder>/parquet``, overwriting any earlier export.
    """
    inputs = Inputs(spark, source)
    report = dealer_yearly_sales(inputs[SALES], inputs[DEALERS])
    output_folder = (
        Folder(spark, folder) if folder else scratch_root(spark).new_subfolder("export")
    )
    export_report(report, output_folder)
    return read_csv_export(output_folder, report.schema)
