"""Test the star schema, country data share, table repairs, curation dry run and catalog audit.

All secrets and VINs in this module are dummy test values.
"""

import hmac
import logging
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.functions.keys import hmac_sha256
from forecourt.plans.curation.load import catalog_audit_in_sql
from forecourt.plans.curation.sharing import governed_country_share
from forecourt.plans.curation.star import (
    StarSchemaError,
    publish_sales_star,
    validate_star,
)
from forecourt.plans.generation.build import erp_curation_rehearsal
from forecourt.plans.quality.mending import repair_warehouse
from forecourt.sources import tables
from forecourt.sources.inputs import Inputs
from forecourt.sources.tables import (
    CUSTOMERS,
    DEALERS,
    HEADERS,
    ITEMS,
    MATERIALS,
    ORDERS,
    SALES,
)
from tests.helpers import assert_matches_sql, make_source, collect_sorted_tuples

DAY = date(2025, 3, 1)


def test_star_calendar_covers_full_years_and_validation_reports_all_errors(
    spark, tiny, warehouse
):
    publish_sales_star(spark, tiny, warehouse)
    assert warehouse.read(tables.STAR_CALENDAR).count() == 366 + 365
    (unknown_member,) = (
        warehouse.read(tables.STAR_DEALERS).filter("dealer_id IS NULL").collect()
    )
    assert set(unknown_member[1:]) == {None}

    products_df = warehouse.read(tables.STAR_PRODUCTS)
    dealers_df = warehouse.read(tables.STAR_DEALERS)
    warehouse.replace(tables.STAR_PRODUCTS, products_df.union(products_df.limit(1)))
    warehouse.replace(tables.STAR_DEALERS, dealers_df.dropna(subset="dealer_id"))
    with pytest.raises(StarSchemaError) as exc_info:
        validate_star(warehouse, Inputs(spark, tiny)[SALES].limit(9))
    assert set(str(exc_info.value).split("; ")) == {
        "star_products repeats a key",
        "a dealer_key has no member",
        "the fact differs from the sales",
    }


@pytest.mark.parametrize("secret", ["k", "é" * 32, "long" * 30])
def test_hmac_sha256_matches_stdlib(spark, secret):
    token = spark.range(1).select(hmac_sha256(F.lit("Vé1"), secret)).first()[0]
    assert token == hmac.new(secret.encode(), "Vé1".encode(), "sha256").hexdigest()


def test_country_share_partitions_by_country_and_tokenizes_vins(
    spark, warehouse, caplog
):
    countries = {1: "Perú", 2: "PERÚ", 3: "", 4: "a/b=c"}
    vins = [" v1 ", "V1", "v2", "000", "", None]
    source = make_source(
        spark,
        {
            DEALERS: ("dealer_id country", [*countries.items(), (1, "Perú")]),
            SALES: (
                "sale_id sale_date dealer_id vin",
                [("s", DAY, dealer, vin) for dealer in (1, 2, 9, None) for vin in vins],
            ),
            ORDERS: (
                "service_order_id dealer_id vin",
                [("o", 3, "v1"), ("p", 4, "v1")],
            ),
        },
    )
    old_secret_rows = governed_country_share(
        spark, source, warehouse, "first"
    ).collect()
    with caplog.at_level(logging.INFO, "forecourt"):
        share_df = governed_country_share(spark, source, warehouse, "second")
    assert "12 rows went to nobody" in caplog.text
    v1_token, v2_token = (
        hmac.new(b"second", vin, "sha256").hexdigest() for vin in (b"V1", b"V2")
    )
    assert Counter(row.vehicle_token for row in share_df.collect()) == {
        v1_token: 6,
        v2_token: 2,
        None: 6,
    }
    assert not {v1_token, v2_token} & {row.vehicle_token for row in old_secret_rows}

    table_dir = Path(
        warehouse.folder_of(tables.COUNTRY_SHARE).path.removeprefix("file:")
    )
    partitions = [
        pq.read_table(path, partitioning=None) for path in table_dir.glob("recipient=*")
    ]
    assert sorted(
        partition["country"].unique().to_pylist() for partition in partitions
    ) == [[country] for country in sorted(countries.values())]
    assert all(partition.column_names == share_df.columns for partition in partitions)
    with pytest.raises(ValueError, match="needs a secret"):
        governed_country_share(spark, source, warehouse)


def test_country_share_includes_all_rows_for_known_dealers(spark, awkward_tables):
    sql = """SELECT country, record_type, record_id, record_date, dealer_id, amount_usd
        FROM (
            SELECT 'sale', sale_id, sale_date, dealer_id, sale_price_usd FROM fact_vehicle_sales
            UNION ALL
            SELECT 'service', service_order_id, order_date, dealer_id, total_usd
            FROM fact_service_orders
        ) AS records (record_type, record_id, record_date, dealer_id, amount_usd)
        JOIN (SELECT DISTINCT dealer_id, country FROM dim_dealership) USING (dealer_id)"""
    share_df = governed_country_share(spark, awkward_tables)
    assert_matches_sql(share_df.drop("vehicle_token"), sql, awkward_tables)


def test_repair_logs_all_changes_and_skips_ambiguous_values(spark, warehouse):
    dealers = [
        *[(1, "A", None, 0.0, 0.0)] * 2,
        (2, "A", "North", 0.0, 5.0),
        (3, "A", "", None, 0.0),
        *(
            (n, "B", region, 1.0, 1.0)
            for n, region in enumerate([None, "East", "West"], 4)
        ),
    ]
    source = make_source(
        spark,
        {
            DEALERS: ("dealer_id country region latitude longitude", dealers),
            SALES: (
                "sale_id oem_brand",
                list(zip("abcd", ["Zeta", "Zeta", " ZETA", None])),
            ),
            ORDERS: (
                "service_order_id csi_score",
                [("a", 0), ("b", 1), ("c", 5), ("d", None)],
            ),
            CUSTOMERS: (
                "mandt kunnr",
                [("1", "007"), ("2", "7"), ("1", "08"), ("1", "008")],
            ),
            HEADERS: (
                "mandt vbeln kunnr",
                [("1", "a", "7"), ("2", "a", "7"), ("1", "b", "8")],
            ),
        },
    )
    assert repair_warehouse(spark, source, warehouse).count() == 10
    assert collect_sorted_tuples(warehouse.read(tables.REPAIR_LOG)) == [
        *[(DEALERS.name, '{"dealer_id":1}', "latitude", "0.0", None)] * 2,
        *[(DEALERS.name, '{"dealer_id":1}', "longitude", "0.0", None)] * 2,
        *[(DEALERS.name, '{"dealer_id":1}', "region", None, "North")] * 2,
        (ORDERS.name, '{"service_order_id":"a"}', "csi_score", "0", None),
        (SALES.name, '{"sale_id":"c"}', "oem_brand", " ZETA", "Zeta"),
        (HEADERS.name, '{"mandt":"1","vbeln":"a"}', "kunnr", "7", "007"),
    ]
    repaired_df = warehouse.read(tables.REPAIRED_TABLES[HEADERS]).select(
        "mandt", "vbeln", "kunnr"
    )
    assert collect_sorted_tuples(repaired_df) == [
        ("1", "a", "007"),
        ("1", "b", "8"),
        ("2", "a", "7"),
    ]


def test_repair_preserves_other_columns_and_is_idempotent(
    spark, awkward_tables, warehouse
):
    inputs = Inputs(spark, awkward_tables)
    report_df = repair_warehouse(spark, awkward_tables, warehouse)
    report_rows = report_df.collect()
    source = {table.name: inputs[table] for table in tables.SOURCE_TABLES}
    for table, repaired_table in tables.REPAIRED_TABLES.items():
        source[table.name] = warehouse.read(repaired_table)
        repaired_cols = [
            row.column_name for row in report_rows if row.table_name == table.name
        ]
        assert source[table.name].dtypes == inputs[table].dtypes
        assert collect_sorted_tuples(
            source[table.name].drop(*repaired_cols)
        ) == collect_sorted_tuples(inputs[table].drop(*repaired_cols))
    rerun_df = repair_warehouse(spark, source)
    assert collect_sorted_tuples(rerun_df) == sorted(
        (*row[:3], 0, *row[4:]) for row in report_rows
    )
