"""Test jobs against hand-calculated results covering ties, boundary values and nulls."""

from datetime import date, datetime, timedelta
from math import log

import pytest

from forecourt.jobs import JOBS
from forecourt.sources.tables import (
    CUSTOMERS,
    DEALERS,
    HEADERS,
    INVENTORY,
    ITEM_CHANGES,
    ITEMS,
    ORDERS,
    SALES,
)
from tests.helpers import assert_same_rows, make_source

JANUARY, FEBRUARY, MARCH, JUNE = (date(2026, month, 1) for month in (1, 2, 3, 6))
DAY = timedelta(1)


@pytest.fixture
def check(spark):
    def assert_job_output(job_name: str, tables: dict, expected: list[tuple]) -> None:
        assert_same_rows(
            JOBS[job_name](spark, make_source(spark, tables)).collect(), expected
        )

    return assert_job_output


def test_feature_drift(check):
    baseline = date(2024, 12, 31)
    current = date(2025, 1, 1)
    orders = [
        (baseline, 0.5, "a"),
        (baseline, 1.0, "a"),
        (current, 1.5, "a"),
        (current, None, "A"),
    ]
    empty_bin_psi = (0.5 - 0.0001) * log(0.5 / 0.0001)
    halved_bin_psi = 0.5 * log(2)
    check(
        "feature_drift",
        {ORDERS: ("order_date labor_hours service_type", orders)},
        [
            ("labor_hours", 2, 2, 0.75, 1.5, 0.75, 2 * empty_bin_psi),
            ("parts_cost_usd", 2, 2, None, None, None, 0.0),
            ("total_usd", 2, 2, None, None, None, 0.0),
            ("service_type", 2, 2, None, None, None, empty_bin_psi + halved_bin_psi),
        ],
    )


def test_stock_reorder_alerts(check):
    snapshots = [
        ("refilled", JANUARY, 0, 5, 1.0, False),
        ("refilled", MARCH, 5, 5, 1.0, False),
        ("recounted", MARCH, None, 9, 1.0, False),
        ("recounted", MARCH, 7, 5, 1.0, False),
        *[("recounted", MARCH, -2, 5, 0.1, None)] * 2,
        ("unpriced", MARCH, 4, 5, None, True),
        ("unpriced", MARCH, 4, 5, None, False),
        ("obsolete", MARCH, 0, 5, 1.0, True),
        ("no point", MARCH, 0, None, 1.0, False),
    ]
    columns = "part_number snapshot_date on_hand_qty reorder_point unit_cost_usd obsolete_flag"
    check(
        "stock_reorder_alerts",
        {
            INVENTORY: (
                f"dealer_id {columns}",
                [(1, *snapshot) for snapshot in snapshots],
            )
        },
        [(1, "recounted", MARCH, -2, 5, 7, 0.7), (1, "unpriced", MARCH, 4, 5, 1, None)],
    )


def test_stock_value_by_age(check):
    snapshots = [
        *(
            (str(age), JUNE, JUNE - age * DAY, 2, 1.5, age == 91)
            for age in (-1, 90, 91, 180, 181, 366)
        ),
        ("undated", JUNE, None, 3, None, True),
        ("sold out", MARCH, None, 9, 1.0, False),
        ("sold out", JUNE, None, 0, 1.0, False),
    ]
    columns = "part_number snapshot_date last_movement_date on_hand_qty unit_cost_usd obsolete_flag"
    check(
        "stock_value_by_age",
        {
            INVENTORY: (
                f"dealer_id {columns}",
                [(1, *snapshot) for snapshot in snapshots],
            )
        },
        [
            (1, "up_to_90", 2, 4, 6.0, 0.0),
            (1, "91_to_180", 2, 4, 6.0, 3.0),
            (1, "181_to_365", 1, 2, 3.0, 0.0),
            (1, "over_365", 1, 2, 3.0, 0.0),
            (1, "unknown", 1, 3, 0.0, 0.0),
        ],
    )


def test_month_end_stock(check):
    snapshots = [
        (1, "a", JANUARY, "x", 9, 1.0),
        (1, "a", FEBRUARY - DAY, "x", 2, 1.5),
        (1, "a", MARCH, None, -1, 1.5),
        *((1, "b", MARCH, category, 4, None) for category in (None, "x", "Y")),
    ]
    columns = (
        "dealer_id part_number snapshot_date part_category on_hand_qty unit_cost_usd"
    )
    check(
        "month_end_stock",
        {INVENTORY: (columns, snapshots)},
        [
            (date(2026, 1, 31), 1, "x", 1, 0, 2, 3.0),
            (date(2026, 2, 28), 1, "x", 1, 1, 2, 3.0),
            (date(2026, 3, 31), 1, None, 1, 0, 0, 0.0),
            (date(2026, 3, 31), 1, "Y", 1, 0, 4, 0.0),
        ],
    )


def test_dealer_scorecard(check):
    dealers = [(1, "A"), (1, "A"), (2, "A"), (3, "A"), (4, "a")]
    sales = [(1, 0.1, 1), (1, 0.2, None), (2, 0.3, 2), (3, 0.0, 1), (9, 50.0, 1)]
    orders = [(3, 10.0, 5), (3, None, 2), (3, 1.0, 7), (4, None, None)]
    check(
        "dealer_scorecard",
        {
            DEALERS: ("dealer_id country", dealers),
            SALES: ("dealer_id sale_price_usd units", sales),
            ORDERS: ("dealer_id total_usd csi_score", orders),
        },
        [
            (1, "A", 0.3, 1, 0, 0.0, None, 1),
            (2, "A", 0.3, 2, 0, 0.0, None, 1),
            (3, "A", 0.0, 0, 3, 11.0, 3.5, 3),
            (4, "a", 0.0, 0, 1, 0.0, None, 1),
        ],
    )


def test_service_order_profile(check):
    orders = [
        ("a", MARCH, -3, ""),
        ("B", JANUARY, 10, "🚗"),
        ("a ", JANUARY, None, "～"),
    ]
    populated_columns = "service_order_id order_date dealer_id vin"
    check(
        "service_order_profile",
        {ORDERS: (populated_columns, orders)},
        [
            ("service_order_id", 3, 0, 3, None, None, "B", "a "),
            ("order_date", 3, 0, 2, None, None, "2026-01-01", "2026-03-01"),
            ("dealer_id", 3, 1, 2, -3.0, 10.0, None, None),
            ("vin", 3, 0, 3, None, None, "", "🚗"),
            *((name, 3, 3, 0, None, None, None, None) for name in ORDERS.columns[4:]),
        ],
    )


def test_spelling_variants(check):
    labels = [
        ("Ñu", "van"),
        ("Ñu", "Van"),
        (" ÑU", None),
        ("N\u0303u", None),
        ("Nu", None),
    ]
    check(
        "spelling_variants",
        {SALES: ("oem_brand segment", labels), ORDERS: ("service_type", [("VAN",)])},
        [
            (SALES.name, "oem_brand", " ÑU", 1, "Ñu", 2),
            (SALES.name, "oem_brand", "N\u0303u", 1, "Ñu", 2),
            (SALES.name, "segment", "Van", 1, "van", 1),
        ],
    )


def test_erp_key_repairs(check):
    customers = [("1", "000"), ("1", "007"), ("1", "08"), ("1", "008"), ("2", "009")]
    customer_keys = ["7", "7", " 007", "007", "8", "9", "0", "", "   ", None]
    check(
        "erp_key_repairs",
        {
            CUSTOMERS: ("mandt kunnr", customers),
            HEADERS: ("mandt kunnr netwr", [("1", key, 1.5) for key in customer_keys]),
        },
        [
            ("header_customer", "1", "7", 2, 3.0, "007"),
            ("header_customer", "1", " 007", 1, 1.5, "007"),
            ("header_customer", "1", "0", 1, 1.5, "000"),
        ],
    )


def test_vehicle_history(check):
    sales = [
        *[("a", " v1", FEBRUARY, "X", 1, 9.0)] * 2,
        ("b", "V1", MARCH, "x", 1, 9.0),
        ("c", "V2", JANUARY, None, 1, 9.0),
        ("d", "V2", JANUARY, "X", 1, 0.0),
        ("e", "000", JANUARY, "X", 1, 9.0),
    ]
    orders = [
        ("o1", "v1", JANUARY, 1, 0.1),
        ("o10", "V1 ", MARCH, 2, 0.2),
        ("o9", "V1", MARCH, None, None),
        *((order_id, "V3", JUNE, 3, None) for order_id in ("p", "q")),
    ]
    check(
        "vehicle_history",
        {
            SALES: ("sale_id vin sale_date oem_brand dealer_id sale_price_usd", sales),
            ORDERS: ("service_order_id vin order_date dealer_id total_usd", orders),
        },
        [
            ("V1", 2, FEBRUARY, 3, 0.3, MARCH, None, 59, True, True),
            ("V2", 1, JANUARY, 0, 0.0, None, None, None, False, False),
            ("V3", 0, None, 2, 0.0, JUNE, 3, 0, False, False),
        ],
    )


def test_order_book_rollforward(check):
    january_end = datetime(2026, 1, 31, 23, 59)
    march_start = datetime(2026, 3, 1)
    changes = [
        (2, january_end, "U", "a", "10", 12.0),
        *[(1, january_end, "D", "a", "10", None)] * 2,
        (3, march_start, "D", "a", "10", None),
        (4, march_start, "U", "a", "30", 7.0),
        (6, datetime(2026, 1, 2), "I", "no header", "10", 99.0),
        (5, january_end, "D", "no header", "10", None),
    ]
    columns = "mandt change_id changed_at change_type vbeln posnr netwr"
    check(
        "order_book_rollforward",
        {
            HEADERS: ("mandt vbeln vkorg", [("1", "a", "O"), ("2", "a", "no items")]),
            ITEMS: (
                "mandt vbeln posnr netwr",
                [("1", "a", "10", 10.0), ("1", "a", "20", None)],
            ),
            ITEM_CHANGES: (columns, [("1", *change) for change in changes]),
        },
        [
            ("1", "O", JANUARY, 10.0, 0.0, 2.0, 0.0, 12.0, 2),
            ("1", "O", FEBRUARY, 12.0, 0.0, 0.0, 0.0, 12.0, 2),
            ("1", "O", MARCH, 12.0, 7.0, 0.0, 12.0, 7.0, 2),
            *(
                ("1", None, month, *[0.0] * 5, 0)
                for month in (JANUARY, FEBRUARY, MARCH)
            ),
        ],
    )
