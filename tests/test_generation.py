"""Test generated table schemas and distributions, and that quality rules match injected defects."""

import math
from collections import Counter
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt import definitions
from forecourt.plans.generation import imitations, injection
from forecourt.plans.generation.build import synthetic_warehouse_build
from forecourt.plans.quality.reconciliation import erp_broken_references
from forecourt.session import settings
from forecourt.sources import tables
from forecourt.sources.inputs import Inputs
from forecourt.sources.tables import DEALERS, INVENTORY, ORDERS, SALES, SOURCE_TABLES
from forecourt.synthetic import defects
from forecourt.synthetic.blueprint import Blueprint, Variety
from forecourt.synthetic.generator import Generator
from forecourt.synthetic.retail import row_numbers
from forecourt.synthetic.vocabulary import Vocabulary
from tests.helpers import make_df, collect_sorted_tuples, within_five_sigma

SEEDED_JOBS = [
    imitations.generate_dealers,
    imitations.generate_vehicle_sales,
    imitations.generate_service_orders,
    imitations.generate_inventory,
    imitations.generate_customers,
    imitations.generate_materials,
    imitations.generate_sales_documents,
    injection.inject_sales_defects,
    injection.inject_service_defects,
    injection.inject_inventory_defects,
]


@pytest.fixture(scope="module")
def given(small):
    return {
        table: pd.read_parquet(f"{small}/{table.name}.parquet")
        for table in SOURCE_TABLES
    }


def assert_drawn_from(values: pd.Series, choices) -> None:
    """Assert that all values are in `choices` and, for large samples, uniformly distributed."""
    choices, counts = set(pd.Series(list(choices)).dropna()), Counter(values)
    assert set(counts) <= choices
    if len(values) >= 20 * len(choices):
        assert all(
            within_five_sigma(counts[c], len(values), 1 / len(choices)) for c in choices
        )


def assert_uniform(values: pd.Series, low: float, high: float, places: int) -> None:
    assert values.between(low, high).all() and (values.round(places) == values).all()
    assert abs(values.mean() - (low + high) / 2) <= 5 * (high - low) / math.sqrt(
        12 * len(values)
    )


def assert_uniform_days(values: pd.Series, start_date: date, num_days: int) -> None:
    assert_uniform(
        values.map(lambda day: (day - start_date).days), 0, num_days - 1, places=0
    )


def format_numbers(pattern: str, numbers) -> list[str]:
    return [pattern.format(number) for number in numbers]


@pytest.mark.parametrize("job", SEEDED_JOBS, ids=lambda job: job.__name__)
def test_output_is_independent_of_order_and_partitioning(
    spark, awkward_tables, empty_tables, job
):
    inputs = Inputs(spark, awkward_tables)
    shuffled = {table.name: inputs[table].repartition(3) for table in SOURCE_TABLES}
    expected = collect_sorted_tuples(job(spark, awkward_tables))
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 3}):
        assert collect_sorted_tuples(job(spark, shuffled)) == expected
    assert job(spark, empty_tables).isEmpty()


@pytest.mark.parametrize("source", ["small", "awkward_tables"])
def test_generate_dealers_matches_reference_implementation(spark, request, source):
    source_dir = request.getfixturevalue(source)
    source_pdf = pd.read_parquet(
        f"{source_dir}/{DEALERS.name}.parquet"
    ).drop_duplicates("dealer_id")
    city_counts = Counter(zip(source_pdf.country, source_pdf.city))
    hubs = sorted(city_counts, key=lambda loc: (-city_counts[loc], loc))[:4]
    sites = [loc for loc in sorted(city_counts) for _ in range(5 if loc in hubs else 3)]
    types, brands = (
        sorted(set(source_pdf[col].dropna())) for col in ("dealer_type", "oem_brand")
    )
    expected = []
    for dealer_id, (country, city) in enumerate(sites, start=1):
        kind = types[dealer_id % len(types)]
        brand = brands[dealer_id % len(brands)]
        region = max(
            source_pdf.region[source_pdf.country == country].dropna(), default=None
        )
        code = f"DLR-{country[:2].upper()}-{dealer_id:04d}"
        expected.append(
            (dealer_id, code, f"{city} {kind}", country, city, region, kind, brand)
        )

    dealers_df = imitations.generate_dealers(spark, source_dir)
    assert [row[:8] for row in collect_sorted_tuples(dealers_df)] == expected
    pdf = dealers_df.toPandas()
    assert_uniform_days(pdf.opened_date, date(2005, 1, 1), 6000)
    assert_uniform(pdf.latitude, -30, 10, places=5)
    assert_uniform(pdf.longitude, -85, -45, places=5)


def test_generate_vehicle_sales(spark, small, given):
    pdf = imitations.generate_vehicle_sales(spark, small).toPandas()
    row_ids = range(len(given[SALES]))
    assert list(pdf.sale_id) == format_numbers("VS-{:08d}", row_ids)
    assert list(pdf.vin) == format_numbers("VIN{:08d}", (7 * i for i in row_ids))
    assert (pdf.units == 1).all() and (
        pdf.model == pdf.oem_brand + " " + pdf.segment
    ).all()
    assert_uniform_days(pdf.sale_date, date(2024, 1, 1), 730)
    assert_drawn_from(pdf.dealer_id, given[DEALERS].dealer_id)
    assert_drawn_from(pdf.oem_brand, given[DEALERS].oem_brand)
    assert_drawn_from(pdf.segment, given[SALES].segment)
    assert_drawn_from(pdf.salesperson_id, format_numbers("SP-{:04d}", range(400)))
    assert_drawn_from(pdf.days_to_deliver, range(3, 48))
    assert_uniform(pdf.sale_price_usd, 15_000, 75_000, places=2)
    assert_uniform(
        (pdf.vehicle_cost_usd / pdf.sale_price_usd).round(5), 0.8, 0.92, places=5
    )
    assert within_five_sigma(pdf.finance_attached.sum(), len(pdf), 0.55)


def test_generate_service_orders(spark, small, given):
    pdf = imitations.generate_service_orders(spark, small).toPandas()
    row_ids = range(len(given[ORDERS]))
    assert list(pdf.service_order_id) == format_numbers("SO-{:08d}", row_ids)
    assert list(pdf.vin) == format_numbers("VIN{:08d}", (13 * i for i in row_ids))
    assert_uniform_days(pdf.order_date, date(2024, 1, 1), 730)
    assert_drawn_from(pdf.dealer_id, given[DEALERS].dealer_id)
    assert_drawn_from(pdf.service_type, given[ORDERS].service_type)
    assert_drawn_from(pdf.csi_score, [3, 4])
    assert_uniform(pdf.labor_hours, 0.5, 8.5, places=1)
    assert_uniform(pdf.parts_cost_usd, 0, 900, places=2)
    assert (pdf.labor_cost_usd == (pdf.labor_hours * 45).round(2)).all()
    assert (pdf.total_usd == (pdf.labor_cost_usd + pdf.parts_cost_usd).round(2)).all()
    for status, probability in {
        "Closed": 0.85,
        "Open": 0.1425,
        "Cancelled": 0.0075,
    }.items():
        assert within_five_sigma((pdf.status == status).sum(), len(pdf), probability)


def test_generate_inventory_at_double_scale(spark, small, given):
    pdf = imitations.generate_inventory(spark, small, scale=2).toPandas()
    row_ids = range(2 * len(given[INVENTORY]))
    assert list(pdf.part_number) == format_numbers(
        "PN-{:06d}", (i % 12_000 for i in row_ids)
    )
    assert_uniform_days(pdf.snapshot_date, date(2026, 1, 1), 180)
    assert_uniform_days(pdf.last_movement_date, date(2025, 6, 1), 400)
    assert_drawn_from(pdf.dealer_id, given[DEALERS].dealer_id)
    assert_drawn_from(pdf.part_category, given[INVENTORY].part_category)
    assert_drawn_from(pdf.on_hand_qty, range(300))
    assert_drawn_from(pdf.reorder_point, range(20, 80))
    assert_uniform(pdf.unit_cost_usd, 5, 505, places=2)
    assert within_five_sigma(pdf.obsolete_flag.sum(), len(pdf), 0.12)


def test_generate_customers(spark, small, given):
    pdf = imitations.generate_customers(spark, small).toPandas()
    source_pdf = given[tables.CUSTOMERS]
    assert list(pdf.kunnr) == format_numbers("{:010d}", range(len(source_pdf)))
    assert list(pdf.name1) == format_numbers("Cliente {}", range(len(source_pdf)))
    assert set(zip(pdf.mandt, pdf.ort01)) == {("100", "N/A")}
    assert_drawn_from(pdf.land1, source_pdf.land1)
    assert_drawn_from(pdf.regio, format_numbers("{:02d}", range(30)))
    assert_drawn_from(pdf.pstlz, format_numbers("{:06d}", range(99_999)))


def test_generate_materials(spark, small, given):
    pdf = imitations.generate_materials(spark, small).toPandas()
    source_pdf = given[tables.MATERIALS]
    assert list(pdf.matnr) == format_numbers("{:018d}", range(len(source_pdf)))
    assert list(pdf.maktx) == format_numbers("Material {}", range(len(source_pdf)))
    assert set(zip(pdf.mandt, pdf.meins)) == {("100", "EA")}
    assert_drawn_from(pdf.mtart, source_pdf.mtart)
    assert_drawn_from(pdf.matkl, format_numbers("{:04d}", range(50)))
    assert_uniform(pdf.brgew, 0, 2000, places=3)
    assert_uniform(pdf.ntgew, 0, 1800, places=3)


def test_generate_sales_documents(spark, small, given):
    pdf = imitations.generate_sales_documents(spark, small).toPandas()
    source_pdf = given[tables.HEADERS]
    assert list(pdf.posnr) == ["000010", "000020", "000030"] * len(source_pdf)
    assert (pdf.arktx == "Posición " + pdf.posnr).all()
    assert set(zip(pdf.mandt, pdf.waerk, pdf.meins)) == {("100", "USD", "EA")}
    assert_drawn_from(
        pdf.matnr, format_numbers("{:018d}", range(len(given[tables.MATERIALS])))
    )
    assert_drawn_from(pdf.kwmeng, range(1, 6))
    assert_drawn_from(pdf.werks, given[tables.ITEMS].werks)
    assert_uniform(pdf.item_netwr, 3_000, 28_000, places=2)

    headers = pdf.drop_duplicates("vbeln")
    assert list(headers.vbeln) == format_numbers("{:010d}", range(len(source_pdf)))
    assert_uniform_days(headers.erdat, date(2024, 1, 1), 730)
    assert_uniform_days(headers.vdatu, date(2024, 1, 5), 730)
    assert_drawn_from(headers.ernam, format_numbers("USER{:03d}", range(50)))
    assert_drawn_from(
        headers.kunnr, format_numbers("{:010d}", range(len(given[tables.CUSTOMERS])))
    )
    assert_drawn_from(headers.auart, source_pdf.auart)
    assert_drawn_from(headers.vkorg, source_pdf.vkorg)
    assert_uniform(headers.header_netwr, 10_000, 80_000, places=2)


def test_joined_headers_and_items_match_denormalized_output(spark, tiny, warehouse):
    flat_df = imitations.generate_sales_documents(spark, tiny, warehouse)
    headers_df = warehouse.read(tables.HEADERS)
    items_df = warehouse.read(tables.ITEMS)
    inputs = Inputs(spark, tiny)
    assert headers_df.dtypes == inputs[tables.HEADERS].dtypes
    assert items_df.dtypes == inputs[tables.ITEMS].dtypes
    joined_df = headers_df.withColumnRenamed("netwr", "header_netwr").join(
        items_df.withColumnRenamed("netwr", "item_netwr"), ["mandt", "vbeln"]
    )
    assert collect_sorted_tuples(
        joined_df.select(flat_df.columns)
    ) == collect_sorted_tuples(flat_df)


def test_partition_count_scales_with_row_count(spark):
    assert row_numbers(spark, 10**10).rdd.getNumPartitions() == 2000


def test_vocabulary_pick_is_independent_of_size_limit(spark, awkward_tables):
    sales_df = Inputs(spark, awkward_tables)[SALES]
    within_limit_df, over_limit_df = (
        Vocabulary.of_column(sales_df, "model", limit).pick(
            spark.range(30), "model", F.col("id")
        )
        for limit in (100, 2)
    )
    assert collect_sorted_tuples(within_limit_df) == collect_sorted_tuples(
        over_limit_df
    )


def test_synthetic_warehouse_has_expected_schemas_and_row_counts(
    spark, tiny, warehouse
):
    report_df = synthetic_warehouse_build(
        spark, tiny, warehouse, sizes={ORDERS.name: 77}
    )
    inputs = Inputs(spark, tiny)
    counts = {table: inputs[table].count() for table in SOURCE_TABLES}
    counts[SALES] += 100
    counts[ORDERS] = 77
    counts[tables.ITEMS] = 3 * counts[tables.HEADERS]
    counts[DEALERS] = (
        3 * inputs[DEALERS].select("country", "city").distinct().count() + 8 + 5
    )
    expected = [
        (table.name, table.layer, counts[table], len(table.columns)) for table in counts
    ]
    assert collect_sorted_tuples(report_df) == sorted(expected)
    assert all(
        warehouse.read(table).dtypes == inputs[table].dtypes for table in SOURCE_TABLES
    )
    assert warehouse.exists(tables.DAILY_KPIS)
    assert erp_broken_references(spark, warehouse).isEmpty()


def test_inject_sales_defects_retains_all_input_rows(spark, small):
    injected_df = injection.inject_sales_defects(spark, small)
    by_defect = {
        name: Counter() for name in ("none", "zero_price", "orphan", "duplicate")
    }
    for row in injected_df.collect():
        by_defect[row.defect][row[:6]] += 1
    original = Counter(
        collect_sorted_tuples(
            Inputs(spark, small)[SALES].select(injected_df.columns[:6])
        )
    )

    zeroed = (original - by_defect["none"]).elements()
    assert by_defect["none"] <= original
    assert Counter((*row[:4], 0.0, row[5]) for row in zeroed) == by_defect["zero_price"]
    assert within_five_sigma(by_defect["zero_price"].total(), original.total(), 0.0005)
    assert by_defect["duplicate"].total() == 40
    assert by_defect["duplicate"] <= by_defect["none"] + by_defect["zero_price"]
    assert sorted(row[0] for row in by_defect["orphan"]) == format_numbers(
        "VS-ZZ{:06d}", range(60)
    )
    assert {row[1:] for row in by_defect["orphan"]} <= {
        (r[1], 99999, *r[3:]) for r in original
    }


def test_injected_duplicates_and_orphans_are_capped_at_input_size(spark):
    df = make_df(spark, SALES, {"sale_id": "a"}, {"sale_id": "a"}, {"sale_id": "b"})
    counts_df = (
        injection.inject_sales_defects(spark, {SALES.name: df})
        .groupBy("defect")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [
        ("duplicate", 3),
        ("none", 3),
        ("orphan", 3),
    ]


def test_zero_price_injection_samples_duplicate_rows_independently(spark):
    sales_df = make_df(spark, SALES, *({"sale_id": str(i % 3)} for i in range(6000)))
    injected_df = defects.damage_sales(
        sales_df, zero_price_rate=0.1, orphans=1, duplicates=0
    )
    assert within_five_sigma(
        injected_df.where("defect = 'zero_price'").count(), 6000, 0.1
    )


def test_synthetic_dealers_match_configured_cardinalities(spark):
    cardinalities = Variety(cities=10, countries=4, regions=3, hubs=1, labels=2)
    dealers_df = Generator(Blueprint(spark, variety=cardinalities)).dealers()
    count_exprs = map(
        F.count_distinct, ["dealer_id", "city", "country", "region", "oem_brand"]
    )
    assert dealers_df.agg(*count_exprs).first() == (32, 10, 4, 3, 2)


def test_hot_key_does_not_dominate_injected_duplicates(spark):
    sale_ids = ["hot"] * 5000 + [str(i) for i in range(100)]
    injected_df = defects.damage_sales(
        make_df(spark, SALES, *({"sale_id": x} for x in sale_ids))
    )
    assert (
        injected_df.where("defect = 'duplicate'").select("sale_id").distinct().count()
        == 40
    )


def test_inflated_totals_round_to_cents_and_preserve_nulls(spark):
    totals = [None, -0.02, 0.02, 10.01]
    df = make_df(
        spark, ORDERS, *({"service_order_id": "o", "total_usd": t} for t in totals)
    )
    injected_df = defects.inject_service_order_defects(
        df, inflation_rate=1, bad_score_rate=1
    )
    expected = [(None, 7), (-0.03, 7), (0.03, 7), (12.51, 7)]
    assert (
        collect_sorted_tuples(injected_df.select("total_usd", "csi_score")) == expected
    )


def test_inject_service_defects_matches_rates_and_preserves_unflagged_values(
    spark, small
):
    rows = injection.inject_service_defects(spark, small).collect()
    assert within_five_sigma(sum(row.total_inflated for row in rows), len(rows), 0.0017)
    assert within_five_sigma(sum(row.score_replaced for row in rows), len(rows), 0.0004)
    assert all(
        row.total_inflated or row.total_usd == row.original_total_usd for row in rows
    )
    assert all(
        row.score_replaced or row.csi_score == row.original_score for row in rows
    )


def test_movement_date_injection_samples_duplicate_obsolete_parts_independently(spark):
    rows = [
        {"part_number": "P", "obsolete_flag": flag} for flag in (True, False, None)
    ] * 4000
    inventory_df = make_df(spark, INVENTORY, *rows)
    injected_df = injection.inject_inventory_defects(
        spark, {INVENTORY.name: inventory_df}
    )
    assert injected_df.count() == 12_000
    updated = injected_df.where("date_replaced").toPandas()
    assert updated.obsolete_flag.all() and within_five_sigma(len(updated), 4000, 0.15)
    assert_uniform_days(updated.last_movement_date, date(2026, 6, 1), 40)
    assert injected_df.where(
        definitions.is_obsolete_with_recent_movement()
    ).count() == len(updated)
