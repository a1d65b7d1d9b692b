"""Cross-table reconciliation and referential integrity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import definitions
from forecourt.functions.dates import month_start
from forecourt.functions.money import money_sum, to_usd
from forecourt.operators.joins import flag_matched_keys, find_orphan_rows, union_all
from forecourt.operators.reconciliation import reconcile, totals_by_class
from forecourt.plans.curation.marts import dealer_monthly_sales
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.tables import (
    CUSTOMERS,
    DEALER_MONTHLY_SALES,
    DEALERS,
    HEADERS,
    ITEMS,
    MATERIALS,
    SALES,
)
from forecourt.sources.warehouse import Target, open_warehouse

# Foreign keys between ERP tables: (child table, key column, parent table).
ERP_FOREIGN_KEYS = {
    "item_header": (ITEMS, "vbeln", HEADERS),
    "header_customer": (HEADERS, "kunnr", CUSTOMERS),
    "item_material": (ITEMS, "matnr", MATERIALS),
}


def reconcile_sales_to_mart(
    spark: SparkSession, source: Source, target: Target = None, rebuild: bool = True
) -> DataFrame:
    """Compare raw sales with the stored dealer mart by month and break down the difference.

    A month is reconciled if sales with no matching dealer or an invalid price account for the
    whole difference. If ``rebuild`` is false, the last published version of the mart is audited.
    """
    inputs = Inputs(spark, source)
    warehouse = open_warehouse(spark, target)
    if rebuild:
        dealer_monthly_sales(spark, source, warehouse)
    sales = flag_matched_keys(inputs[SALES], inputs[DEALERS], ["dealer_id"]).select(
        month_start("sale_date").alias("sale_month"),
        F.col("sale_price_usd").alias("amount"),
        definitions.classify_sale(F.col("is_known")).alias("kind"),
    )
    mart = warehouse.read(DEALER_MONTHLY_SALES).select(
        "sale_month", F.col("revenue_usd").alias("amount"), F.lit("mart").alias("kind")
    )
    classes = ["accepted", "no_dealer", "bad_price", "mart"]
    totals = totals_by_class(
        sales.unionByName(mart), ["sale_month"], "amount", "kind", classes
    )
    accepted, no_dealer, bad_price, mart_total = (
        F.zeroifnull(f"{name}_total") for name in classes
    )
    source_rows = (
        F.col("accepted_rows") + F.col("no_dealer_rows") + F.col("bad_price_rows")
    )
    source_total = accepted + no_dealer + bad_price
    difference = source_total - mart_total
    return totals.select(
        "sale_month",
        source_rows.alias("source_rows"),
        to_usd(source_total).alias("source_usd"),
        "no_dealer_rows",
        to_usd(no_dealer).alias("no_dealer_usd"),
        "bad_price_rows",
        to_usd(bad_price).alias("bad_price_usd"),
        to_usd(mart_total).alias("mart_usd"),
        to_usd(difference).alias("difference_usd"),
        (difference == no_dealer + bad_price).alias("reconciled"),
    )


def reconcile_headers_to_items(spark: SparkSession, source: Source) -> DataFrame:
    """Find ERP documents missing a header, items or value, or mismatched by a cent or more."""
    inputs = Inputs(spark, source)
    datasets = {"header": inputs[HEADERS], "item": inputs[ITEMS]}
    difference = F.col("header_total") - F.col("item_total")
    finding = (
        F.when(F.col("header_rows") == 0, "no_header")
        .when(F.col("item_rows") == 0, "no_items")
        .when(difference.isNull(), "missing_value")
        .when(difference != 0, "value_differs")
    )
    return (
        reconcile(datasets, ["mandt", "vbeln"], "netwr")
        .select(
            "mandt",
            "vbeln",
            finding.alias("finding"),
            to_usd("header_total").alias("header_usd"),
            F.col("item_rows").alias("item_count"),
            to_usd("item_total").alias("items_usd"),
            to_usd(difference).alias("difference_usd"),
        )
        .dropna(subset="finding")
    )


def erp_broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """Return orphan header, customer and material keys with the net value they affect."""
    inputs = Inputs(spark, source)
    return union_all(find_orphan_keys(inputs, fk_name) for fk_name in ERP_FOREIGN_KEYS)


def find_orphan_keys(inputs: Inputs, fk_name: str) -> DataFrame:
    """Return a foreign key's unmatched values, pre-aggregating so a hot key is looked up once."""
    child, key, parent = ERP_FOREIGN_KEYS[fk_name]
    child_keys = (
        inputs[child]
        .groupBy("mandt", key)
        .agg(
            F.count("*").alias("row_count"),
            to_usd(money_sum("netwr")).alias("net_value_usd"),
        )
    )
    orphans = find_orphan_rows(child_keys, inputs[parent], ["mandt", key])
    return orphans.select(F.lit(fk_name).alias("link_name"), "*").withColumnRenamed(
        key, "missing_key"
    )
