"""Small source tables that cover edge cases in the input data.

All data is synthetic, including the deliberately malformed text. Values are sampled from short
lists so that nulls, ties, duplicates and boundary values occur frequently.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.sources import tables
from forecourt.sources.tables import Table

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Case, whitespace and Unicode normalization variants of one word. The last two values sort
# differently by code point than by UTF-16 code unit.
LABELS = ["Ñandú", "ÑANDÚ", "Ñandú ", "Ñandú", "", None, "～", "\U0001f697"]
NAMES = [
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "  padded ",
    "\\N",
    "",
    "NULL",
    "🚗é",
]
VINS = [None, "", "  ", "000", " 00 ", "0 0", "ß1", "SS1", "\tV1"] + [
    variant for number in range(40) for variant in (f"V{number}", f" v{number} ")
]
DEALER_IDS = [*range(1, 15), 1, 1, 1, 4, 4, 44, -3, 777, 99999, None]
AMOUNTS = [
    None,
    0.0,
    -0.01,
    -50.0,
    0.01,
    0.1,
    0.2,
    1.01,
    50.0,
    100.0,
    199.99,
    800.0,
    98765432.1,
]
DAYS = [
    date(year, month, 1) + timedelta(offset)
    for year in (2023, 2024, 2025)
    for month in (1, 3, 4, 7, 11)
    for offset in (-2, -1, 0, 6)
]
CLIENTS = ["100", "200"]
NUMBERS = ["001", "002", "003", "004", "005", "1", "001 "]


def make_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate rows for all nine input tables."""
    rng = random.Random(seed)

    def generate_rows(keys: Sequence[dict], **choices: Sequence) -> list[dict]:
        return [
            {**key, **{name: rng.choice(values) for name, values in choices.items()}}
            for key in keys
        ]

    def sample_keys(num_keys: int, **key_values: Sequence) -> list[dict]:
        keys = [
            dict(zip(key_values, values)) for values in product(*key_values.values())
        ]
        return rng.sample(keys, num_keys)

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    dealers = generate_rows(
        [{"dealer_id": dealer_id} for dealer_id in [*range(1, 13), 44, 500, 99999]],
        dealer_code=["D/1", "D/2"],
        dealer_name=NAMES,
        country=["Aria", "aria", "Ñu", "Z"],
        city=["Port", "Vale", "Élan"],
        region=[None, None, "", "North", "South"],
        dealer_type=LABELS,
        oem_brand=LABELS,
        opened_date=[None, date(2001, 2, 3)],
        latitude=[None, 0.0, -0.0, 1.5],
        longitude=[None, 0.0, 0.0, -70.25],
    )
    sales = generate_rows(
        [{}] * 700,
        sale_id=[f"S{number}" for number in range(900)] + ["s1", "S1 ", ""],
        sale_date=DAYS,
        dealer_id=DEALER_IDS,
        vin=VINS,
        oem_brand=LABELS * 20 + ["Rare", "Rarer"],
        segment=LABELS,
        model=NAMES + [None],
        units=[1, 1, 1, 1, 3, 0, -1, None],
        sale_price_usd=AMOUNTS,
        vehicle_cost_usd=AMOUNTS,
        finance_attached=[True, False, None],
        salesperson_id=["E1", "E2", None],
        days_to_deliver=[0, 7, 30, None],
    )
    sales += [{**row, rng.choice(list(row)[2:]): None} for row in rng.sample(sales, 60)]
    orders = generate_rows(
        [{"service_order_id": f"O{number}"} for number in range(900)],
        order_date=DAYS,
        dealer_id=DEALER_IDS,
        vin=VINS,
        service_type=LABELS * 20 + ["Rare", "Rarer"],
        labor_hours=[None, 0.5, 1.0, 2.0, 6.0, 8.0, 14.0],
        parts_cost_usd=AMOUNTS[:-1],
        labor_cost_usd=AMOUNTS[:-1],
        total_usd=AMOUNTS[:-1],
        csi_score=[None, -1, 0, 1, 3, 4, 4, 4, 5, 5, 5, 5, 6],
        status=["Open", "", None],
    )
    for order in orders:
        if (
            None not in (order["parts_cost_usd"], order["labor_cost_usd"])
            and rng.random() < 0.8
        ):
            discrepancy = rng.choice([0] * 9 + [0.01])
            order["total_usd"] = round(
                order["parts_cost_usd"] + order["labor_cost_usd"] + discrepancy, 2
            )
    snapshot_date = date(2026, 6, 1)
    inventory = generate_rows(
        [{}] * 500,
        snapshot_date=[snapshot_date, snapshot_date, date(2026, 1, 5)],
        dealer_id=[dealer_id for dealer_id in DEALER_IDS if dealer_id],
        part_number=["P1", "p1", "P1 ", "P2", "P3", "P4", ""],
        part_category=LABELS,
        on_hand_qty=[None, None, -(2**31), 0, 5, 5, 5, 20, 20],
        reorder_point=[None, 5, 6, 60],
        unit_cost_usd=[None, 0.1, 19.99],
        last_movement_date=[None]
        + [
            snapshot_date - timedelta(age)
            for age in (-3, 0, 1, 90, 91, 180, 181, 365, 366)
        ],
        obsolete_flag=[True, False, None],
    )
    document_ids = [f"{number:03d}" for number in range(30)]
    item_keys = {"mandt": CLIENTS, "vbeln": document_ids, "posnr": ["10", "20", "30"]}
    item_values = {
        "matnr": NUMBERS + [None],
        "arktx": NAMES + [None],
        "kwmeng": [1, 2, None],
        "netwr": [None, 0.0, 0.1, 0.2, -0.1],
        "werks": ["W1", None],
        "meins": ["EA", None],
    }
    changes = generate_rows(
        [{"change_id": change_id} for change_id in range(300)],
        changed_at=[datetime(2026, 3, 29, 2, 30, second) for second in range(3)],
        change_type=["I", "U", "D", "d"],
        **item_keys,
        **item_values,
    )
    return {
        tables.DEALERS: with_duplicates(dealers),
        tables.SALES: with_duplicates(sales),
        tables.ORDERS: orders,
        tables.INVENTORY: with_duplicates(inventory),
        tables.CUSTOMERS: generate_rows(
            sample_keys(8, mandt=CLIENTS, kunnr=NUMBERS[:5]),
            name1=NAMES + [None],
            land1=LABELS,
        ),
        tables.MATERIALS: generate_rows(
            sample_keys(8, mandt=CLIENTS, matnr=NUMBERS[:5]),
            mtart=LABELS,
            maktx=NAMES + [None],
        ),
        tables.HEADERS: generate_rows(
            sample_keys(50, mandt=CLIENTS, vbeln=document_ids),
            erdat=[date(2024, 12, 31), date(2025, 1, 1)],
            auart=LABELS,
            netwr=[None, 0.0, 0.1, 0.2, 0.3],
            vkorg=["A", None],
            kunnr=NUMBERS + [None],
        ),
        tables.ITEMS: generate_rows(sample_keys(100, **item_keys), **item_values),
        tables.ITEM_CHANGES: with_duplicates(changes),
    }


def to_arrow(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema. Missing columns are null."""
    fields = [field.split() for field in table.schema.split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def write_folder(folder: Path, rows_by_table: Mapping[Table, Sequence[Mapping]]) -> str:
    """Write all nine input tables to a source directory. Omitted tables are written empty."""
    for table in (*tables.SOURCE_TABLES, tables.ITEM_CHANGES):
        append_file(folder, table, rows_by_table.get(table, []))
    return str(folder)


def append_file(folder: Path | str, table: Table, rows: Sequence[Mapping]) -> None:
    """Append a Parquet part file to a table in a source directory."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )
