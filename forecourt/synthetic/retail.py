"""Generate clean synthetic dealers, sales, service orders and inventory snapshots.

Each fact row is a pure function of its row ID and the seed, so partitions are generated without
a shuffle and the output is deterministic at any table size and on any cluster.
"""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.definitions import LABOR_RATE_USD
from forecourt.functions.draws import RandomColumnGenerator
from forecourt.functions.keys import zero_pad
from forecourt.functions.money import to_cents
from forecourt.operators.joins import flag_matched_keys
from forecourt.operators.ranking import number_rows
from forecourt.sources.tables import DEALERS, INVENTORY, ORDERS, SALES
from forecourt.synthetic.vocabulary import Vocabulary, add_random_columns

SEED = 42

# Two-year date range for sales, service orders and ERP documents.
FIRST_DAY = date(2024, 1, 1)
DAYS = 730

# Probability of each service order status.
ORDER_STATUSES = {"Closed": 0.85, "Open": 0.1425, "Cancelled": 0.0075}


def row_numbers(
    spark: SparkSession, num_rows: int, rows_per_partition: int = 5_000_000
) -> DataFrame:
    """Return ``id`` values in ``[0, num_rows)``, partitioned for small files and cheap retries."""
    num_partitions = math.ceil(num_rows / rows_per_partition)
    if num_partitions > spark.sparkContext.defaultParallelism:
        return spark.range(num_rows, numPartitions=num_partitions)
    return spark.range(num_rows)


def dealer_cities(dealers_df: DataFrame, num_hubs: int = 4) -> DataFrame:
    """Return ``country``, ``city``, ``region`` and ``is_hub`` for each city in a dealer table.

    Hubs are the cities with the most dealers. Each city gets its country's maximum ``region``.
    """
    city_keys = ["country", "city"]
    cities_df = dealers_df.groupBy(*city_keys).agg(
        F.count_distinct("dealer_id").alias("dealers")
    )
    hubs_df = cities_df.orderBy(F.desc("dealers"), *city_keys).limit(num_hubs)
    regions_df = dealers_df.groupBy("country").agg(F.max("region").alias("region"))
    return flag_matched_keys(
        cities_df.select(*city_keys).join(regions_df, "country"),
        hubs_df,
        city_keys,
        "is_hub",
    )


def make_dealers(
    cities_df: DataFrame,
    dealer_types: Vocabulary,
    brands: Vocabulary,
    seed: int = SEED,
    dealers_per_hub: int = 5,
    dealers_per_non_hub: int = 3,
) -> DataFrame:
    """Generate dealers numbered by country and city, assigning type and brand round-robin."""
    num_dealers = F.when(F.col("is_hub"), dealers_per_hub).otherwise(
        dealers_per_non_hub
    )
    outlets_df = cities_df.withColumn(
        "outlet", F.explode(F.sequence(F.lit(1), num_dealers))
    )
    dealers_df = number_rows(outlets_df, ["country", "city", "outlet"], "dealer_id")
    dealers_df = dealer_types.pick(dealers_df, "dealer_type", F.col("dealer_id"))
    dealers_df = brands.pick(dealers_df, "oem_brand", F.col("dealer_id"))
    rng = RandomColumnGenerator(seed, "dealers", "dealer_id")
    code_parts = [
        F.lit("DLR"),
        F.upper(F.substring("country", 1, 2)),
        zero_pad("dealer_id", 4),
    ]
    return dealers_df.withColumns(
        {
            "dealer_code": F.concat_ws("-", *code_parts),
            "dealer_name": F.concat_ws(" ", "city", "dealer_type"),
            "opened_date": rng.day("opened", date(2005, 1, 1), 6000),
            "latitude": rng.number("latitude", -30, 10, places=5),
            "longitude": rng.number("longitude", -85, -45, places=5),
        }
    ).select(*DEALERS.columns)


def make_sales(
    spark: SparkSession,
    num_rows: int,
    dealer_ids: Vocabulary,
    brands: Vocabulary,
    segments: Vocabulary,
    seed: int = SEED,
) -> DataFrame:
    """Generate single-vehicle sales with a gross margin of 8 to 20%."""
    rng = RandomColumnGenerator(seed, "sales", "id")
    price = rng.number("price", 15_000, 75_000, places=2)
    df = add_random_columns(
        row_numbers(spark, num_rows),
        rng,
        dealer_id=dealer_ids,
        oem_brand=brands,
        segment=segments,
    )
    return df.withColumns(
        {
            "sale_id": zero_pad("id", 8, "VS-"),
            "sale_date": rng.day("date", FIRST_DAY, DAYS),
            "vin": _vehicle_number(stride=7),
            "model": F.concat_ws(" ", "oem_brand", "segment"),
            "units": F.lit(1),
            "sale_price_usd": price,
            "vehicle_cost_usd": to_cents(price * rng.number("cost share", 0.80, 0.92))
            / 100,
            "finance_attached": rng.chance("finance", 0.55),
            "salesperson_id": zero_pad(rng.below("salesperson", 400), 4, "SP-"),
            "days_to_deliver": rng.integer("delivery", 3, 47),
        }
    ).select(*SALES.columns)


def make_service_orders(
    spark: SparkSession,
    num_rows: int,
    dealer_ids: Vocabulary,
    service_types: Vocabulary,
    seed: int = SEED,
    score_range: tuple[int, int] = (3, 4),
    status_weights: Mapping[str, float] = ORDER_STATUSES,
) -> DataFrame:
    """Generate service orders with a flat hourly labor rate and totals of parts plus labor."""
    rng = RandomColumnGenerator(seed, "service orders", "id")
    labor_hours = rng.number("hours", 0.5, 8.5, places=1)
    parts_cost = rng.number("parts", 0, 900, places=2)
    labor_cost = to_cents(labor_hours * LABOR_RATE_USD) / 100
    df = add_random_columns(
        row_numbers(spark, num_rows),
        rng,
        dealer_id=dealer_ids,
        service_type=service_types,
    )
    return df.withColumns(
        {
            "service_order_id": zero_pad("id", 8, "SO-"),
            "order_date": rng.day("date", FIRST_DAY, DAYS),
            "vin": _vehicle_number(stride=13),
            "labor_hours": labor_hours,
            "parts_cost_usd": parts_cost,
            "labor_cost_usd": labor_cost,
            "total_usd": to_cents(parts_cost + labor_cost) / 100,
            "csi_score": rng.integer("score", *score_range),
            "status": rng.weighted("status", status_weights),
        }
    ).select(*ORDERS.columns)


def make_inventory(
    spark: SparkSession,
    num_rows: int,
    dealer_ids: Vocabulary,
    categories: Vocabulary,
    seed: int = SEED,
    num_parts: int = 12_000,
) -> DataFrame:
    """Generate inventory snapshots that cycle through part numbers, with about 12% obsolete."""
    rng = RandomColumnGenerator(seed, "inventory", "id")
    df = add_random_columns(
        row_numbers(spark, num_rows),
        rng,
        dealer_id=dealer_ids,
        part_category=categories,
    )
    return df.withColumns(
        {
            "snapshot_date": rng.day("snapshot", date(2026, 1, 1), 180),
            "part_number": zero_pad(F.col("id") % num_parts, 6, "PN-"),
            "on_hand_qty": rng.integer("on hand", 0, 299),
            "reorder_point": rng.integer("reorder point", 20, 79),
            "unit_cost_usd": rng.number("cost", 5, 505, places=2),
            "last_movement_date": rng.day("movement", date(2025, 6, 1), 400),
            "obsolete_flag": rng.chance("obsolete", 0.12),
        }
    ).select(*INVENTORY.columns)


def _vehicle_number(stride: int) -> Column:
    """Derive a VIN from ``id``. Sales and orders use different strides, so only some overlap."""
    return zero_pad(F.col("id") * stride % 99_999_999, 8, "VIN")
