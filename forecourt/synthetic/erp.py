"""Synthetic ERP master data and sales documents with referential integrity.

Customer and material IDs are sequential from 0, so foreign keys can be generated from the row
counts alone, without joining the tables.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName
from forecourt.functions.draws import RandomColumnGenerator
from forecourt.functions.keys import zero_pad
from forecourt.sources.tables import CUSTOMERS, HEADERS, ITEMS, MATERIALS
from forecourt.synthetic.retail import DAYS, FIRST_DAY, SEED, row_numbers
from forecourt.synthetic.vocabulary import Vocabulary, add_random_columns

# ERP client and unit of measure used for all generated rows.
CLIENT = "100"
UNIT = "EA"


def make_customers(
    spark: SparkSession, num_rows: int, countries: Vocabulary, seed: int = SEED
) -> DataFrame:
    """Generate the customer master table."""
    rng = RandomColumnGenerator(seed, "customers", "id")
    columns = {
        "mandt": F.lit(CLIENT),
        "kunnr": _customer_number("id"),
        "name1": F.concat_ws(" ", F.lit("Cliente"), "id"),
        "ort01": F.lit("N/A"),
        "regio": zero_pad(rng.below("province", 30), 2),
        "pstlz": zero_pad(rng.below("postal code", 99_999), 6),
    }
    df = add_random_columns(row_numbers(spark, num_rows), rng, land1=countries)
    return df.withColumns(columns).select(*CUSTOMERS.columns)


def make_materials(
    spark: SparkSession, num_rows: int, material_types: Vocabulary, seed: int = SEED
) -> DataFrame:
    """Generate the material master table."""
    rng = RandomColumnGenerator(seed, "materials", "id")
    columns = {
        "mandt": F.lit(CLIENT),
        "matnr": _material_number("id"),
        "matkl": zero_pad(rng.below("group", 50), 4),
        "meins": F.lit(UNIT),
        "brgew": rng.number("gross weight", 0, 2000, places=3),
        "ntgew": rng.number("net weight", 0, 1800, places=3),
        "maktx": F.concat_ws(" ", F.lit("Material"), "id"),
    }
    df = add_random_columns(row_numbers(spark, num_rows), rng, mtart=material_types)
    return df.withColumns(columns).select(*MATERIALS.columns)


def make_headers(
    spark: SparkSession,
    num_rows: int,
    num_customers: int,
    document_types: Vocabulary,
    sales_orgs: Vocabulary,
    seed: int = SEED,
) -> DataFrame:
    """Generate document headers. Net values are random and do not reconcile with item totals."""
    rng = RandomColumnGenerator(seed, "headers", "id")
    columns = {
        "mandt": F.lit(CLIENT),
        "vbeln": zero_pad("id", 10),
        "erdat": rng.day("created", FIRST_DAY, DAYS),
        "ernam": zero_pad(rng.below("user", 50), 3, "USER"),
        "netwr": rng.number("value", 10_000, 80_000, places=2),
        "waerk": F.lit("USD"),
        "kunnr": _customer_number(rng.below("customer", num_customers)),
        "vdatu": rng.day("delivery", FIRST_DAY + timedelta(4), DAYS),
    }
    df = add_random_columns(
        row_numbers(spark, num_rows), rng, auart=document_types, vkorg=sales_orgs
    )
    return df.withColumns(columns).select(*HEADERS.columns)


def make_items(
    headers_df: DataFrame,
    num_materials: int,
    plants: Vocabulary,
    seed: int = SEED,
    items_per_header: int = 3,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Generate line items numbered 10, 20, etc. ``carry`` lists header columns to pass through."""
    positions = F.sequence(F.lit(10), F.lit(10 * items_per_header), F.lit(10))
    positions_df = headers_df.select(
        "mandt", "vbeln", *carry, F.explode(positions).alias("position")
    )
    rng = RandomColumnGenerator(seed, "items", "mandt", "vbeln", "position")
    columns = {
        "posnr": zero_pad("position", 6),
        "matnr": _material_number(rng.below("material", num_materials)),
        "arktx": zero_pad("position", 6, "Posición "),
        "kwmeng": rng.integer("quantity", 1, 5),
        "netwr": rng.number("value", 3_000, 28_000, places=2),
        "meins": F.lit(UNIT),
    }
    df = add_random_columns(positions_df, rng, werks=plants)
    return df.withColumns(columns).select(*ITEMS.columns, *carry)


def _customer_number(customer_id: ColumnOrName) -> Column:
    return zero_pad(customer_id, 10)


def _material_number(material_id: ColumnOrName) -> Column:
    return zero_pad(material_id, 18)
