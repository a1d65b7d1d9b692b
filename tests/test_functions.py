"""Test column expressions against exact arithmetic in Python."""

import hashlib
import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions.draws import RandomColumnGenerator
from forecourt.functions.keys import (
    is_usable_vin,
    surrogate_key,
    normalize_vin,
    zero_pad,
)
from forecourt.functions.money import margin_pct, money_sum, percent, rounded_ratio
from forecourt.functions.predicates import is_out_of_range, has_sum_mismatch
from forecourt.sources.inputs import inline_table
from tests.helpers import collect_sorted_tuples

CENTS = st.integers(-(10**14), 10**14)


def round_half_up(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)) / 100, value)


@settings(max_examples=10, deadline=None, database=None)
@given(amounts=st.lists(CENTS, min_size=1, max_size=200))
def test_money_sum_is_exact(spark, amounts):
    df = inline_table(
        spark, [(None,), *((cents / 100,) for cents in amounts)], "amount double"
    )
    assert df.agg(money_sum("amount")).first()[0] == Decimal(sum(amounts)) / 100


def test_money_sum_does_not_overflow_when_cents_exceed_int64(spark):
    total = spark.range(100_000).agg(money_sum(F.lit(9_000_000_000_000.01))).first()[0]
    assert total == Decimal("9000000000000.01") * 100_000
    assert total * 100 > 2**63


@settings(max_examples=10, deadline=None, database=None)
@given(
    pairs=st.lists(
        st.tuples(st.integers(-(10**11), 10**11), CENTS), min_size=1, max_size=200
    )
)
def test_percent_rounds_the_exact_quotient(spark, pairs):
    amounts = [(Decimal(part) / 100, Decimal(whole) / 100) for part, whole in pairs]
    df = inline_table(spark, amounts, "part decimal(20,2), whole decimal(20,2)")
    actual = [row[0] for row in df.select(percent("part", "whole")).collect()]
    assert actual == [
        round_half_up(Fraction(100 * a, b)) if b else None for a, b in pairs
    ]


def test_rounded_ratio_rounds_exact_ties_away_from_zero(spark):
    cases = [
        (1005, 1000, 1.01),
        (-1005, 1000, -1.01),
        (1005, -1000, -1.01),
        (10_049_999_999_999, 10**13, 1.0),
        (1, 0, None),
    ]
    df = inline_table(spark, cases, "top bigint, bottom bigint, expected double")
    for actual, expected in df.select(
        rounded_ratio("top", "bottom"), "expected"
    ).collect():
        assert actual == expected


def test_margin_is_null_for_zero_revenue_or_null_cost(spark):
    df = inline_table(spark, [(0, 5), (10, None), (8, 10)], "revenue int, cost int")
    assert collect_sorted_tuples(df.select(margin_pct("revenue", "cost"))) == [
        (None,),
        (None,),
        (-25.0,),
    ]


def test_sum_mismatch_detects_one_cent_but_tolerates_float_error(spark):
    cases = [(0.3, 0.1, 0.2), (0.31, 0.1, 0.2), (None, 0.1, 0.2)]
    df = inline_table(spark, cases, "total double, a double, b double")
    rows = df.select(has_sum_mismatch("total", "a", "b")).collect()
    assert [row[0] for row in rows] == [False, True, None]


def test_range_bounds_are_inclusive(spark):
    assert collect_sorted_tuples(
        spark.range(7).filter(is_out_of_range("id", 1, 5))
    ) == [(0,), (6,)]


def test_zero_pad_does_not_truncate(spark):
    df = inline_table(spark, [(7,), (123456,)], "number bigint")
    assert collect_sorted_tuples(df.select(zero_pad("number", 4, "N-"))) == [
        ("N-0007",),
        ("N-123456",),
    ]


def test_surrogate_key_hashes_concatenated_values(spark):
    actual = spark.range(1).select(surrogate_key(F.lit("ñ1"), F.lit("10"))).first()[0]
    assert actual == hashlib.sha256("ñ1|10".encode()).hexdigest()


def test_normalize_vin_only_trims_spaces_and_uppercases_ascii(spark):
    vins = [" ab1 ", "ßé", "\tA", "0 0", "000", " 0 ", "", None]
    df = inline_table(spark, [(vin,) for vin in vins], "vin string")
    normalized_df = df.filter(is_usable_vin("vin")).select(normalize_vin("vin"))
    assert [row[0] for row in normalized_df.collect()] == ["AB1", "ßé", "\tA", "0 0"]


def test_random_columns_depend_on_seed_and_key_but_not_partitioning(spark):
    def generate_values(seed, n_partitions):
        df = spark.range(500, numPartitions=n_partitions)
        return collect_sorted_tuples(
            df.select("id", RandomColumnGenerator(seed, "test", "id").fraction("x"))
        )

    assert generate_values(1, 1) == generate_values(1, 7)
    assert generate_values(1, 1) != generate_values(2, 1)


def test_random_columns_cover_their_range_and_are_independent(spark):
    n_rows = 40_000
    generator = RandomColumnGenerator(42, "test", "id")
    df = spark.range(n_rows).select(
        generator.fraction("a").alias("a"),
        generator.fraction("b").alias("b"),
        generator.integer("c", -2, 2).alias("c"),
        generator.day("d", date(2024, 2, 28), 3).alias("d"),
        generator.weighted("e", {"x": 3, "never": 0, "y": 1}).alias("e"),
    )
    correlation, integers, max_date, labels, y_fraction = df.agg(
        F.corr("a", "b"),
        F.collect_set("c"),
        F.max("d"),
        F.collect_set("e"),
        F.count_if(F.col("e") == "y") / n_rows,
    ).first()
    assert abs(correlation) < 5 / math.sqrt(n_rows)
    assert sorted(integers) == [-2, -1, 0, 1, 2]
    assert max_date == date(2024, 3, 1)
    assert sorted(labels) == ["x", "y"]
    assert abs(y_fraction - 0.25) < 5 * math.sqrt(0.25 * 0.75 / n_rows)
