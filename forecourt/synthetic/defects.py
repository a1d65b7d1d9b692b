"""Inject known defects into tables to verify that the data quality rules detect them.

Row selection depends only on row content and the seed, not on ordering or partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.definitions import RECENT_MOVEMENT_SINCE, UNASSIGNED_DEALER_ID
from forecourt.functions.columns import ColumnOrName
from forecourt.functions.draws import RandomColumnGenerator
from forecourt.functions.keys import row_hash, zero_pad
from forecourt.functions.money import to_cents
from forecourt.functions.predicates import null_as_false
from forecourt.operators.joins import union_all
from forecourt.operators.ranking import top_k
from forecourt.operators.survivors import dedupe_by_key, number_copies
from forecourt.sources.scratch import staged, stored
from forecourt.synthetic.retail import SEED


def set_values(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Overwrite columns with constants, nulls or expressions in rows matching ``condition``."""
    return df.withColumns(
        {
            name: F.when(condition, F.lit(value)).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def make_duplicates(
    df: DataFrame, count: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by``, to be appended as duplicates."""
    return df.orderBy(*order_by).limit(count)


def make_orphans(
    df: DataFrame,
    count: int,
    order_by: Sequence[ColumnOrName],
    id_column: str,
    id_prefix: str,
    invalid_foreign_key: Mapping[str, object],
) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, with new IDs and an invalid foreign key."""
    values = {name: F.lit(value) for name, value in invalid_foreign_key.items()}
    values[id_column] = zero_pad(F.col("_rank") - 1, 6, id_prefix)
    return top_k(df, order_by, count, "_rank").withColumns(values).drop("_rank")


def scale_amount(amount: ColumnOrName, factor: float) -> Column:
    """Multiply the amount by ``factor`` and round to the nearest cent."""
    return F.round(to_cents(amount) * factor) / 100


def damage_dealers(
    dealers: DataFrame,
    null_region_every: int = 4,
    zero_coords_every: int = 11,
    duplicates: int = 5,
) -> DataFrame:
    """Deduplicate dealers, inject null regions and zero coordinates, then repeat the first few."""
    dealer_id = F.col("dealer_id")
    df = dedupe_by_key(dealers, ["dealer_id"])
    df = set_values(df, dealer_id % null_region_every == 0, {"region": None})
    df = set_values(
        df, dealer_id % zero_coords_every == 0, {"latitude": 0.0, "longitude": 0.0}
    )
    return df.unionByName(make_duplicates(df, duplicates, ["dealer_id"]))


def damage_sales(
    sales: DataFrame,
    seed: int = SEED,
    zero_price_rate: float = 0.0005,
    orphans: int = 60,
    duplicates: int = 40,
    unique_key: Sequence[str] = (),
) -> DataFrame:
    """Inject zero prices, orphans and exact duplicates, labeled in the ``defect`` column.

    Random values are derived from each row's hash, so the table is not shuffled. If the table has
    a ``unique_key``, passing it also skips the check for existing duplicates.
    """
    rng = RandomColumnGenerator(seed, "sales defects", "_hash", "_copy")
    sample_size = orphans + duplicates
    is_zeroed = rng.chance("price", zero_price_rate)
    sort_key = rng.fraction("pick")
    df = sales.withColumn("_hash", row_hash(*(unique_key or sales.columns)))
    if unique_key:
        df = df.withColumn("_copy", _first_copy_index())
    else:
        df = _number_affected_copies(df, is_zeroed, sort_key, sample_size)
    df = df.withColumns({"defect": F.lit("none"), "_luck": sort_key})
    zero_price = {"sale_price_usd": 0.0, "defect": "zero_price"}
    zeroed_df = set_values(df, is_zeroed, zero_price)

    # Sort by copy index first so existing duplicates are sampled only if distinct rows run out.
    order_by = ["_copy", "_luck", *sales.columns]
    sampled_df = stored(make_duplicates(df, sample_size, order_by))
    reverse_order_by = ["_copy", F.desc("_luck"), *sales.columns]
    duplicates_df = set_values(
        make_duplicates(sampled_df, duplicates, reverse_order_by), is_zeroed, zero_price
    )
    invalid_dealer_key = {"dealer_id": UNASSIGNED_DEALER_ID}
    orphans_df = make_orphans(
        sampled_df, orphans, order_by, "sale_id", "VS-ZZ", invalid_dealer_key
    )
    dfs = [
        zeroed_df,
        orphans_df.withColumn("defect", F.lit("orphan")),
        duplicates_df.withColumn("defect", F.lit("duplicate")),
    ]
    return union_all(dfs).select(*sales.columns, "defect")


def inject_service_order_defects(
    orders: DataFrame,
    seed: int = SEED,
    inflation_rate: float = 0.0017,
    inflation_factor: float = 1.25,
    bad_score_rate: float = 0.0004,
    bad_score: int = 7,
) -> DataFrame:
    """Inject inflated totals and out-of-range scores, adding flag and original-value columns."""
    rng = RandomColumnGenerator(seed, "service defects", "service_order_id")
    df = orders.withColumns(
        {
            "original_total_usd": F.col("total_usd"),
            "original_score": F.col("csi_score"),
            "total_inflated": rng.chance("total", inflation_rate),
            "score_replaced": rng.chance("score", bad_score_rate),
        }
    )
    inflated_total = scale_amount("total_usd", inflation_factor)
    df = set_values(df, F.col("total_inflated"), {"total_usd": inflated_total})
    return set_values(df, F.col("score_replaced"), {"csi_score": bad_score})


def damage_inventory(
    inventory: DataFrame, seed: int = SEED, rate: float = 0.15, days: int = 40
) -> DataFrame:
    """Set a recent movement date on some obsolete parts, adding flag and original-value columns.

    Only obsolete rows can be affected, so only they are shuffled to number their duplicates.
    """
    df = inventory.withColumn("original_movement_date", F.col("last_movement_date"))
    rng = RandomColumnGenerator(seed, "inventory defects", "_identity")
    obsolete_df = _with_row_hash(df.filter("obsolete_flag")).withColumn(
        "date_replaced", rng.chance("hit", rate)
    )
    recent_movement = {
        "last_movement_date": rng.day("date", RECENT_MOVEMENT_SINCE, days)
    }
    corrupted_df = set_values(
        obsolete_df, F.col("date_replaced"), recent_movement
    ).drop("_copy", "_identity")
    active_df = df.filter(~null_as_false(F.col("obsolete_flag"))).withColumn(
        "date_replaced", F.lit(False)
    )
    return active_df.unionByName(corrupted_df)


def _with_row_hash(df: DataFrame) -> DataFrame:
    """Add ``_copy`` and an ``_identity`` hash so exact duplicates are sampled independently."""
    numbered_df = number_copies(df, "_copy")
    return numbered_df.withColumn("_identity", F.xxhash64(*numbered_df.columns))


def _number_affected_copies(
    df: DataFrame, is_corrupted: Column, sort_key: Column, sample_size: int
) -> DataFrame:
    """Add ``_copy``, numbering exact duplicates only where it affects the result.

    Numbering matters only when a row in a duplicate group is corrupted or could be sampled.
    Finding those groups shuffles only the hashes.
    """
    hashes_df = number_copies(df.select("_hash"), "_copy", least_copies=2)
    with staged(hashes_df) as duplicate_hashes:
        corrupted_hashes = duplicate_hashes.filter(is_corrupted)
        candidate_hashes = make_duplicates(
            duplicate_hashes, sample_size, ["_copy", sort_key]
        )
        affected_hashes = stored(
            corrupted_hashes.union(candidate_hashes).select("_hash").distinct()
        )
    unaffected_df = df.join(affected_hashes, "_hash", "left_anti").withColumn(
        "_copy", _first_copy_index()
    )
    return unaffected_df.unionByName(
        number_copies(df.join(affected_hashes, "_hash", "left_semi"), "_copy")
    )


def _first_copy_index() -> Column:
    return F.lit(0).cast("bigint")
