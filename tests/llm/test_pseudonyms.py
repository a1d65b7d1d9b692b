"""Test that pseudonyms are valid, consistent and reversible, and that non-PII text is unchanged.

All PII here is synthetic: either published test numbers or values generated by the tests.
"""

import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.feistel import Feistel
from forecourt.llm.pseudonyms import PII_KINDS, pseudonymize
from forecourt.session import settings
from tests.helpers import final_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    random_text,
    read_sample_rows,
    with_extra_columns,
)

SECRET = "made up for the test"

# Keyed by PII kind. Each inner list holds equivalent formats of the same value.
PII_VALUES = {
    "email": [["jo.doe+42@mail.example.com", "Jo.Doe+42@Mail.Example.com"]],
    "iban": [
        ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"],
        ["GB82WEST12345698765432"],
    ],
    "card": [
        ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
        ["378282246310005", "3782 822463 10005"],
    ],
    "phone": [
        ["+1 (202) 555-0143", "1-202-555-0143", "+12025550143"],
        ["202.555.0199", "(202) 555-0199"],
        ["+44 20 7946 0958", "+442079460958"],
    ],
    "ssn": [["078-05-1120"], ["899-99-9999"], ["667-01-0001"]],
    "ip": [["192.0.2.17"], ["0.0.0.0"], ["255.255.255.255"]],
    "date": [
        ["2024-02-29", "2024/02/29"],
        ["29.02.2024"],
        ["12/31/2099"],
        ["1900-01-01"],
    ],
}
NON_PII_TEXTS = [
    *EDGE_CASE_TEXTS,
    "4111111111111112 fails its check, as DE88370400440532013000 does",
    "2023-02-29 13/13/2020 31 June 2001 1899-01-01 666-12-3456 123-00-4567",
    "256.1.1.1 1.2.3.4.5 01.2.3.4 version 4.0. pi is 3.4111111111111111",
    "ab4111111111111111cd 12345 +5 @name a@b 1,000,000 12:30 (123) 555-0100",
    "1" * 50_000 + "a." * 50_000 + "@" * 1000,
]


def mask_texts(spark, texts, **options) -> list[str]:
    masked_df = pseudonymize(
        make_documents(spark, texts), **{"secret": SECRET, **options}
    )
    return [row.text for row in collect_sorted(masked_df)]


def format_pattern(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def normalize_value(value: str) -> str:
    return re.sub(r"\W", "", value).lower()


def is_valid(kind: str, value: str) -> bool:
    if kind == "card":
        weighted_digits = (
            int(digit) * (1 + i % 2)
            for i, digit in enumerate(normalize_value(value)[::-1])
        )
        return sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0
    if kind == "iban":
        return (
            int(
                "".join(str(int(c, 36)) for c in normalize_value(value)[4:] + value[:4])
            )
            % 97
            == 1
        )
    return kind != "ip" or ipaddress.ip_address(value).version == 4


def test_feistel_network_is_an_invertible_permutation(spark):
    symbols = F.array(
        F.col("id") % 3, F.floor(F.col("id") / 3) % 10, F.floor(F.col("id") / 30)
    )
    radices = F.lit([3, 10, 7])
    permuted_df = spark.range(210).select(
        symbols.alias("a"), Feistel("k").permute("t", symbols, radices)
    )
    permuted_df = permuted_df.toDF("a", "b")
    rows = permuted_df.withColumn(
        "c", Feistel("k", True).permute("t", F.col("b"), radices)
    ).collect()
    assert sorted(row.a for row in rows) == sorted(row.b for row in rows)
    assert (
        all(row.a == row.c for row in rows) and sum(row.a == row.b for row in rows) < 8
    )


def test_pseudonyms_preserve_format_validity_and_equality(spark):
    cases = [
        (kind, variants[0], value)
        for kind in PII_VALUES
        for variants in PII_VALUES[kind]
        for value in variants
    ]
    texts = [f"é {value}, and again\n{value}." for _, _, value in cases]
    docs_df = with_extra_columns(make_documents(spark, texts), "n_card", "_found")
    result_df = pseudonymize(docs_df, SECRET)
    pseudonyms = {}
    for row, (kind, canonical_value, value) in zip(
        collect_sorted(result_df), cases, strict=True
    ):
        pseudonym = re.fullmatch(r"é (.+), and again\n\1\.", row.text)[1]
        assert (
            pseudonym != value
            and format_pattern(pseudonym) == format_pattern(value)
            and is_valid(kind, pseudonym)
        )
        assert pseudonyms.setdefault(
            canonical_value, normalize_value(pseudonym)
        ) == normalize_value(pseudonym)
        assert [row[f"n_{pii_kind}"] for pii_kind in PII_KINDS] == [
            2 * (pii_kind == kind) for pii_kind in PII_KINDS
        ]
        assert row["_found"] == "_found"
    masked_texts = [row.text for row in collect_sorted(result_df)]
    assert mask_texts(spark, masked_texts, restore=True) == texts
    assert not set(mask_texts(spark, texts, secret="another")) & set(masked_texts)


def test_non_pii_text_is_unchanged(spark):
    rows = collect_sorted(pseudonymize(make_documents(spark, NON_PII_TEXTS), SECRET))
    assert [row.text for row in rows] == NON_PII_TEXTS
    assert {row[f"n_{kind}"] for row in rows for kind in PII_KINDS} == {0}
    assert pseudonymize(make_documents(spark, []), SECRET, kinds=["ip"]).isEmpty()


def test_masks_adjacent_values_and_values_in_long_text(spark):
    values = [groups[0][0] for groups in PII_VALUES.values()]
    pairs = [(left, right) for left in values for right in values]
    filler = random_text(50_000)
    texts = [*values, *map(" ".join, pairs), f"{filler} {values[2]}"]
    masked_texts = mask_texts(spark, texts)
    pseudonyms = dict(zip(values, masked_texts))
    assert masked_texts[len(values) : -1] == [
        f"{pseudonyms[left]} {pseudonyms[right]}" for left, right in pairs
    ]
    assert masked_texts[-1] == f"{filler} {pseudonyms[values[2]]}"


def test_date_pseudonyms_are_unique_and_consistent_across_formats(spark):
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y", "%d %B %Y", "%B %d, %Y"]
    dates = [
        date(year, 2, day) for year in range(1900, 2100, 7) for day in range(10, 29)
    ]
    texts = [
        "; ".join(map(original_date.strftime, date_formats)) + "; 192.0.2.1"
        for original_date in dates
    ]
    masked_dates = []
    for text in mask_texts(spark, texts, kinds=["date"], day_first=True):
        *date_strings, ip_address = text.split("; ")
        (masked_date,) = set(map(datetime.strptime, date_strings, date_formats))
        assert 1900 <= masked_date.year <= 2099 and ip_address == "192.0.2.1"
        masked_dates.append(masked_date)
    assert len(set(masked_dates)) == len(dates)


@pytest.mark.parametrize(
    "options", [{"secret": ""}, {"kinds": []}, {"kinds": ["name"]}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        mask_texts(spark, [], **options)


def test_job_masks_sample_pii_without_python_udfs_or_shuffle(spark, small):
    with settings(spark, {queries.SECRET_CONFIG_KEY: SECRET}):
        result_df = queries.pseudonymized_documents(spark, small)
    assert not re.search("Python|Arrow|Pandas|Exchange", final_plan(result_df))
    pii_pattern = re.compile(
        r"[\w.]+@\S+\.com|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b\d+(?:\.\d+){3}\b"
    )
    originals = sorted(
        read_sample_rows(small, "documents"), key=lambda row: row["doc_id"]
    )
    n_matches = 0
    for row, original in zip(collect_sorted(result_df), originals, strict=True):
        values = pii_pattern.findall(original["text"])
        for value in values:
            assert (value in row.text) == (
                value.isdigit() and not is_valid("card", value)
            )
        assert pii_pattern.split(row.text) == pii_pattern.split(original["text"])
        n_matches += len(values)
    assert n_matches > 50
