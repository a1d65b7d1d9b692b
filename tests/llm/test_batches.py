"""Tests for the array and batch helpers shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.batches import add_columns, split_batches
from forecourt.llm.columns import normalize_whitespace
from forecourt.llm.steps import temporary_steps
from forecourt.llm.text_statistics import with_text_statistics
from forecourt.llm.words import Words
from forecourt.sources.scratch import scratch_root
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    split_words,
)

texts = st.lists(
    st.none() | st.text("ab é🚗\n\t\x0b\x1c\u00a0", max_size=20), max_size=8
)


@given(texts, st.integers(0, 3))
def test_word_splitting_matches_regex_on_sliced_arrays(values, offset):
    words = Words(pa.array(values, pa.string())[offset:])
    flat_words = [word.decode() for word in words.distinct.take(words.ids).to_pylist()]
    actual = [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [split_words(text) for text in values[offset:]]


def test_word_hashes_match_iff_words_are_equal():
    stems = ["x" * length for length in range(1, 80)]
    variants = [
        word for stem in stems for word in (stem, f"{stem}\0", f"{stem}y", f"y{stem}")
    ]
    words = Words(pa.array([" ".join(variants), "\n".join(reversed(variants))]))
    assert np.array_equal(words.hashes, words.distinct_hashes[words.ids])
    assert len(set(words.hashes)) == len(variants)


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_rolling_min_is_correct_and_hashes_match_iff_windows_are_equal(
    values, window_size
):
    windows = [
        tuple(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    numbers = np.array(values, np.uint64)
    assert arrays.rolling_min(numbers, window_size).tolist() == [
        min(window) for window in windows
    ]
    hashes = arrays.rolling_hash(arrays.mix64(numbers), window_size).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_split_batches_preserves_rows_and_exceeds_limit_by_at_most_one_row():
    values = ["x" * size for size in (10, 5000, 0, 900, 900, 900, 70_000, 1)]
    batches = [
        batch["t"].to_pylist()
        for batch in split_batches([pa.record_batch({"t": values})], 2000)
    ]
    assert sum(batches, []) == values and len(batches) > 2
    assert all(sum(map(len, batch[:-1])) < 2000 for batch in batches)


def test_filter_on_computed_column_does_not_reevaluate_udf(spark):
    def compute(batch):
        return {"a": batch["id"], "b": batch["id"]}

    df = add_columns(
        spark.range(9), {"id": F.col("id")}, compute, "a int, b int"
    ).filter("a > 6")
    assert (
        df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    )
    assert sorted(df.collect()) == [(7, 7, 7), (8, 8, 8)]


def test_normalize_whitespace_preserves_words(spark):
    rows = collect_sorted(
        make_documents(spark, EDGE_CASE_TEXTS).withColumn(
            "text", normalize_whitespace("text")
        )
    )
    assert [row.text for row in rows] == [
        " ".join(split_words(text)) for text in EDGE_CASE_TEXTS
    ]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF2062C3")).cast("string").alias("text")
    )
    assert with_text_statistics(invalid_df).select("n_words", "word_chars").first() == (
        2,
        4,
    )


def test_temporary_steps_writes_to_scratch_dir_and_cleans_up_on_exit(spark):
    initial_dirs = set(scratch_root(spark).subfolders())
    with temporary_steps() as materialize:
        assert materialize(spark.range(5).repartition(2)).count() == 5
        assert len(set(scratch_root(spark).subfolders()) - initial_dirs) == 1
    assert set(scratch_root(spark).subfolders()) == initial_dirs
