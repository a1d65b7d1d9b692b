"""Sales star schema for BI tools, with referential integrity and one fact row per source row.

Product and date keys are derived from each sale's own columns, so the fact table is written
without a shuffle and dimension keys are stable across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import date_to_int
from forecourt.functions.keys import row_hash
from forecourt.functions.money import money_sum, to_usd_or_zero
from forecourt.operators.joins import (
    flag_matched_keys,
    find_orphan_rows,
    skew_join,
    union_all,
)
from forecourt.operators.rules import key_counts
from forecourt.operators.survivors import dedupe_by_key
from forecourt.session import run_concurrently
from forecourt.sources.inputs import Inputs, Source, inline_table
from forecourt.sources.tables import (
    DEALERS,
    SALES,
    STAR_CALENDAR,
    STAR_DEALERS,
    STAR_PRODUCTS,
    STAR_SALES,
)
from forecourt.sources.warehouse import Target, Warehouse, open_warehouse

UNKNOWN_DEALER_KEY = -1

_PRODUCT = ["oem_brand", "segment", "model"]
_DIMENSION_KEYS = {
    STAR_DEALERS: "dealer_key",
    STAR_PRODUCTS: "product_key",
    STAR_CALENDAR: "date_key",
}


class StarSchemaError(ValueError):
    """The stored star schema has duplicate or orphan keys, or does not match its source totals."""


def publish_sales_star(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Overwrite and validate the star schema, then return sales by country, brand and quarter."""
    inputs = Inputs(spark, source)
    warehouse = open_warehouse(spark, target)
    sales, dealers = inputs[SALES], inputs[DEALERS]
    product_key = row_hash(*_PRODUCT).alias("product_key")
    dealer_key = F.when(F.col("is_known"), _dealer_key()).otherwise(UNKNOWN_DEALER_KEY)
    star_tables = {
        STAR_DEALERS: _dealer_dimension(dealers),
        STAR_PRODUCTS: sales.select(*_PRODUCT)
        .distinct()
        .select(product_key, *_PRODUCT),
        STAR_CALENDAR: _date_dimension(sales, "sale_date"),
        STAR_SALES: flag_matched_keys(sales, dealers, ["dealer_id"]).select(
            dealer_key.alias("dealer_key"),
            product_key,
            date_to_int("sale_date").alias("date_key"),
            *sales.drop("sale_date", *_PRODUCT).columns,
        ),
    }
    run_concurrently(
        spark, lambda table: warehouse.replace(table, star_tables[table]), star_tables
    )
    validate_star(warehouse, sales)
    return quarterly_sales(warehouse)


def validate_star(warehouse: Warehouse, sales: DataFrame) -> None:
    """Raise `StarSchemaError` on duplicate keys, orphan keys or totals differing from ``sales``."""
    fact_df = warehouse.read(STAR_SALES)
    violations = {}
    for table, key in _DIMENSION_KEYS.items():
        dim_df = warehouse.read(table)
        violations[f"{table.name} repeats a key"] = key_counts(dim_df, [key]).filter(
            "row_count > 1"
        )
        fact_keys = fact_df.select(key).distinct()
        violations[f"a {key} has no member"] = find_orphan_rows(
            fact_keys, dim_df, [key], True
        )
    errors_df = union_all(
        df.limit(1).select(F.lit(message).alias("fault"))
        for message, df in violations.items()
    )
    totals = (
        df.agg(F.count("*"), money_sum("sale_price_usd")) for df in (fact_df, sales)
    )
    errors, fact_totals, source_totals = run_concurrently(
        warehouse.spark, DataFrame.collect, [errors_df, *totals]
    )
    messages = [row.fault for row in errors]
    if fact_totals != source_totals:
        messages.append("the fact differs from the sales")
    if messages:
        raise StarSchemaError("; ".join(messages))


def quarterly_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate sale count, revenue and distinct key counts by country, brand and quarter."""
    quarter_cols = ["sale_year", "sale_quarter"]
    dates = warehouse.read(STAR_CALENDAR).select("date_key", "year", "quarter")
    dates = dates.toDF("date_key", *quarter_cols)
    days_in_quarter = F.count("*").over(Window.partitionBy(*quarter_cols)).cast("int")
    dimensions = {
        "dealer_key": warehouse.read(STAR_DEALERS).select("dealer_key", "country"),
        "product_key": warehouse.read(STAR_PRODUCTS).select("product_key", "oem_brand"),
        "date_key": dates.withColumn("days_in_quarter", days_in_quarter),
    }
    sales = warehouse.read(STAR_SALES).groupBy(*dimensions)
    sales = sales.agg(
        F.count("*").alias("sales"), money_sum("sale_price_usd").alias("revenue")
    )
    for key, dim_df in dimensions.items():
        sales = skew_join(sales, dim_df, [key], keys_from=warehouse.read(STAR_SALES))
    return sales.groupBy("country", "oem_brand", *quarter_cols).agg(
        F.sum("sales").alias("sale_count"),
        F.count_distinct("dealer_key").alias("dealer_count"),
        F.count_distinct("product_key").alias("product_count"),
        F.count_distinct("date_key").alias("day_count"),
        F.max("days_in_quarter").alias("days_in_quarter"),
        to_usd_or_zero(F.sum("revenue")).alias("revenue_usd"),
    )


def _dealer_key() -> Column:
    """Use the dealer ID as the key, decrementing negative IDs to reserve `UNKNOWN_DEALER_KEY`."""
    return F.col("dealer_id") - (F.col("dealer_id") < 0).cast("int")


def _dealer_dimension(dealers: DataFrame) -> DataFrame:
    known_df = dedupe_by_key(dealers, ["dealer_id"]).select(
        _dealer_key().alias("dealer_key"), "*"
    )
    unknown_df = inline_table(
        dealers.sparkSession, [(UNKNOWN_DEALER_KEY,)], "dealer_key bigint"
    )
    return known_df.unionByName(unknown_df, allowMissingColumns=True)


def _date_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """Build a date dimension covering the full calendar years spanned by ``date_col``."""
    end_date = F.make_date(F.year(F.max(date_col)), F.lit(12), F.lit(31))
    dates = df.agg(F.sequence(F.trunc(F.min(date_col), "year"), end_date).alias("days"))
    return dates.select(F.explode("days").alias("day")).select(
        date_to_int("day").alias("date_key"),
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.dayofweek("day").alias("day_of_week"),
    )
