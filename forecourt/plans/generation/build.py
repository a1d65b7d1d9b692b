"""Build a complete synthetic warehouse, or just its ERP tables, in one run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.money import money_sum, to_usd
from forecourt.operators.documents import BUSINESS_NAMES
from forecourt.operators.joins import skew_join, union_all
from forecourt.plans.curation.documents import sales_document_flat
from forecourt.plans.curation.load import describe_tables
from forecourt.plans.curation.marts import daily_kpis
from forecourt.session import run_concurrently
from forecourt.sources import tables
from forecourt.sources.inputs import Inputs, Source
from forecourt.sources.warehouse import Target, Warehouse, open_warehouse
from forecourt.synthetic import defects
from forecourt.synthetic.blueprint import Blueprint, Variety
from forecourt.synthetic.generator import Generator
from forecourt.synthetic.retail import SEED

# Maps each ERP table to its foreign key columns and their parent tables.
_FOREIGN_KEYS = {
    tables.CUSTOMERS: {},
    tables.MATERIALS: {},
    tables.HEADERS: {"kunnr": tables.CUSTOMERS},
    tables.ITEMS: {"vbeln": tables.HEADERS, "matnr": tables.MATERIALS},
}
_FOREIGN_KEYS[tables.FLAT_DOCUMENTS] = (
    _FOREIGN_KEYS[tables.HEADERS] | _FOREIGN_KEYS[tables.ITEMS]
)


def synthetic_warehouse_build(
    spark: SparkSession,
    source: Source | None = None,
    target: Target = None,
    sizes: Mapping[str, int] | None = None,
    scale: float = 1.0,
    seed: int = SEED,
    variety: Variety = Variety(),
) -> DataFrame:
    """Write eight synthetic tables with injected defects, and the daily KPIs derived from them.

    The tables are modeled on ``source``. Without a source, they use synthetic values with the
    cardinalities in ``variety`` and the default row counts, which pass the acceptance suite.
    ``sizes`` overrides row counts by table name, and ``scale`` multiplies the remaining counts.
    """
    warehouse = open_warehouse(spark, target)
    inputs = None if source is None else Inputs(spark, source)
    generator = Generator(Blueprint(spark, inputs, sizes, scale, variety), seed)

    dealers = warehouse.replace(
        tables.DEALERS, defects.damage_dealers(generator.dealers())
    )
    headers = generator.headers()
    builders = {
        tables.SALES: lambda: defects.damage_sales(
            generator.sales(dealers), seed, unique_key=["sale_id"]
        ),
        tables.ORDERS: lambda: defects.inject_service_order_defects(
            generator.service_orders(dealers), seed
        ),
        tables.INVENTORY: lambda: defects.damage_inventory(
            generator.inventory(dealers), seed
        ),
        tables.CUSTOMERS: generator.customers,
        tables.MATERIALS: generator.materials,
        tables.HEADERS: lambda: headers,
        tables.ITEMS: lambda: generator.items(headers),
    }

    def write_table(table: tables.Table) -> None:
        warehouse.replace(table, builders[table]().select(*table.columns))

    run_concurrently(spark, write_table, builders)
    daily_kpis(spark, warehouse, warehouse)
    table_stats = describe_tables(warehouse, tables.SOURCE_TABLES)
    return table_stats.select("table_name", "layer", "row_count", "column_count")


def erp_curation_rehearsal(
    spark: SparkSession,
    source: Source | None = None,
    target: Target = None,
    sizes: Mapping[str, int] | None = None,
    scale: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Write and curate four synthetic ERP tables, then return control totals for reconciliation.

    Sizes and values are chosen as in `synthetic_warehouse_build`. No other tables are required.
    """
    warehouse = open_warehouse(spark, target)
    inputs = None if source is None else Inputs(spark, source)
    generator = Generator(Blueprint(spark, inputs, sizes, scale), seed)
    headers = generator.headers()
    builders = {
        tables.CUSTOMERS: generator.customers,
        tables.MATERIALS: generator.materials,
        tables.HEADERS: lambda: headers,
        tables.ITEMS: lambda: generator.items(headers),
    }
    run_concurrently(
        spark, lambda table: warehouse.replace(table, builders[table]()), builders
    )
    sales_document_flat(spark, warehouse, warehouse)
    return erp_control_totals(warehouse)


def erp_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, orphan row count and net value of each ERP table and the flat table."""
    totals = []
    for table, foreign_keys in _FOREIGN_KEYS.items():
        erp_names = {
            business_name: erp_name
            for erp_name, business_name in BUSINESS_NAMES.items()
        }
        df = warehouse.read(table).withColumnsRenamed(erp_names)
        is_orphan = F.lit(False)
        net_value = F.col("netwr") if foreign_keys else F.lit(None).cast("double")
        df = keys_df = df.select("mandt", *foreign_keys, net_value.alias("value"))
        for key, parent in foreign_keys.items():
            parent_df = warehouse.read(parent).select(
                "mandt", key, F.lit(True).alias(f"has_{key}")
            )
            df = skew_join(df, parent_df, ["mandt", key], "left", keys_from=keys_df)
            is_orphan |= F.isnull(f"has_{key}")
        totals.append(
            df.agg(
                F.lit(table.name).alias("table_name"),
                F.lit(table.layer).alias("layer"),
                F.count("*").alias("row_count"),
                F.count_if(is_orphan).alias("unresolved_rows"),
                to_usd(money_sum("value")).alias("net_value_usd"),
            )
        )
    return union_all(totals)
