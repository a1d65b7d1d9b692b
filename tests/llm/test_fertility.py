"""Tests for tokenizer fertility metrics against reference libraries, and for the quality rules."""

import base64
import math
import random
from collections import Counter
from importlib import resources

import pytest
import regex
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from forecourt.llm import queries
from forecourt.llm.fertility import (
    TOLERANCE_BANDS,
    BASE_COUNTS,
    apply_fertility_rules,
    measure_fertility,
)
from forecourt.llm.tokenizing import BYTE_BPE, PIECE_BPE
from forecourt.session import settings
from forecourt.sources.inputs import inline_table
from tests.helpers import NO_BROADCAST, assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    load_reference_tokenizer,
    random_text,
    read_sample_rows,
    remove_repeated_ngrams,
    vocabulary_path,
    with_extra_columns,
    split_words,
)


def test_counts_and_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d\n \n \nx\nx\nx \nx",
        random_text(40_000, vocabulary=60),
    ]
    tokenizer = load_reference_tokenizer(BYTE_BPE)
    model = SentencePieceProcessor(model_file=str(vocabulary_path(PIECE_BPE)))
    for row, text in zip(
        collect_sorted(measure_fertility(make_documents(spark, texts))),
        texts,
        strict=True,
    ):
        text, words = text or "", split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        assert [row[name] for name in BASE_COUNTS] == [
            len(words),
            len("".join(words)),
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
            len(words) - len(remove_repeated_ngrams([text], 3)[0]),
        ]
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        pieces = [piece for word in words for piece in model.encode(word)]
        assert [row[name] for name in TOLERANCE_BANDS] == pytest.approx(
            [
                len(text) / max(len(ids), 1),
                len(regex.findall(r"[\p{L}\p{M}0-9]", text)) / max(len(pieces), 1),
                sum(map(model.is_byte, pieces)) / max(len(pieces), 1),
                sum(
                    n / len(ids) * math.log2(len(ids) / n)
                    for n in Counter(ids).values()
                ),
            ]
        )


def test_detects_dominant_script(spark):
    script_by_text = {
        "1.": "None",
        "да да no": "Cyrillic",
        "漢字a": "Han",
        "ab αβ": "Latin",
        "ᚠ": "Other",
    }
    results = collect_sorted(measure_fertility(make_documents(spark, script_by_text)))
    assert [row.script for row in results] == list(script_by_text.values())


def test_tolerance_bands_are_computed_per_language_and_script(spark):
    # Synthetic prose, its Greek transliteration, and two kinds of low-quality text.
    latin_to_greek = str.maketrans("etaoinshrd", "εταοινσηρδ")
    rng = random.Random(0)
    rows = [
        *(("en", random_text(200, seed)) for seed in range(20)),
        *(
            (None, random_text(200, seed).translate(latin_to_greek))
            for seed in range(20)
        ),
        (
            "en",
            " ".join(base64.b64encode(rng.randbytes(9)).decode() for _ in range(200)),
        ),
        ("en", random_text(200).replace("e", "\U000e0041")),
        *[("xx", " ".join(chr(0x10400 + n % 70) * (1 + n // 70) for n in range(200)))]
        * 2,
        ("en", random_text(49)),
        ("en", "buy it now " * 40),
        ("en", None),
    ]
    schema = "doc_id long, lang string, text string"
    docs_df = inline_table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    docs_df = with_extra_columns(
        docs_df, "kept", "script", "_group", "_quartiles", "_slot"
    )
    docs_df = docs_df.withColumn("tags", F.create_map(F.lit("language"), "lang"))
    with settings(spark, NO_BROADCAST):
        results = collect_sorted(apply_fertility_rules(measure_fertility(docs_df)))
    assert [row.kept for row in results] == [True] * 40 + [False] * 7
    assert [row.base_failed for row in results] == [False] * 44 + [True] * 3
    assert "chars_per_token" in results[40].failed_bands
    assert all("byte_fallback_share" in row.failed_bands for row in results[41:44])
    assert {(row["_group"], row["_quartiles"], row["_slot"]) for row in results} == {
        ("_group", "_quartiles", "_slot")
    }


def test_empty_input_returns_empty_result(spark):
    assert apply_fertility_rules(
        measure_fertility(make_documents(spark, [])), language=None
    ).isEmpty()


def test_quality_rules_match_reference_sql_and_agree_with_labels(spark, small):
    result_df = queries.quality_rules(spark, small)
    counts_df = result_df.select("doc_id", *BASE_COUNTS, "base_failed")
    assert_matches_sql(
        counts_df, resources.read_text("forecourt.llm", "base_rules.sql"), small
    )

    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(small, "labels")
    }
    confusion_matrix = Counter(
        (labels.get(r.doc_id), r.kept) for r in result_df.collect() if r.n_words >= 50
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
