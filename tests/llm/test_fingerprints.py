"""Test prefix hashes against direct character comparison."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm.fingerprints import (
    PrefixHashes,
    with_common_extension,
    with_fingerprints,
)
from forecourt.sources.inputs import inline_table
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    random_text,
    with_extra_columns,
)

texts = st.text("ab\x00🚗", max_size=12)


@given(st.lists(st.tuples(texts, texts, texts, texts), min_size=1, max_size=5))
def test_prefix_hashes_match_character_comparison(rows):
    left_hashes, right_hashes = (
        PrefixHashes(pa.array([r[i] + r[i + 1] for r in rows])) for i in (0, 2)
    )
    lengths = np.array([list(map(len, row)) for row in rows])
    left_starts, left_lengths, right_starts, right_lengths = lengths.T
    spans_equal = left_hashes.spans(left_starts, left_lengths) == right_hashes.spans(
        right_starts, right_lengths
    )
    assert spans_equal.tolist() == [b == d for _, b, _, d in rows]
    extensions = left_hashes.common_extension(right_hashes, left_starts, right_starts)
    assert extensions.tolist() == [len(commonprefix([b, d])) for _, b, _, d in rows]
    suffix_lengths = [
        len(commonprefix([(a + b)[::-1], (c + d)[::-1]])) for a, b, c, d in rows
    ]
    assert left_hashes.common_suffix(right_hashes).tolist() == suffix_lengths


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    long_text = random_text(300_000)
    values = [
        *EDGE_CASE_TEXTS,
        "\x00",
        "\x00\x00",
        long_text,
        long_text[:-1] + "?",
        *reversed(EDGE_CASE_TEXTS),
        long_text,
    ]
    docs_df = with_extra_columns(
        make_documents(spark, values), "fingerprint", "n_chars", "text0"
    )
    rows = collect_sorted(with_fingerprints(docs_df))
    assert [row.n_chars for row in rows] == [len(text or "") for text in values]
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert with_fingerprints(make_documents(spark, [])).isEmpty()


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    cases = [
        ("abcdefgh", "abcXYfgh", 3, 3, 0.75),
        ("aaaa", "aa", 2, 2, 0.5),
        ("é🚗", "é🚗", 2, 2, 1.0),
        ("abc", None, 0, 0, 0.0),
        (None, "", 0, 0, 1.0),
    ]
    pairs_df = inline_table(
        spark, [case[:2] for case in cases], "text string, other string"
    )
    compared_df = with_fingerprints(pairs_df, others={"old": "other"})
    result_df = compared_df.select(
        "text", "other", "old_prefix", "old_suffix", "old_likeness"
    )
    assert_same_rows(result_df.collect(), cases)


def test_common_extension_handles_arbitrary_offsets(spark):
    cases = [
        ("banana", 1, "banana", 3, 3),
        ("xé🚗y", 1, "é🚗z", 0, 2),
        *(("aa", start, "aa", 0, 0) for start in (None, -1, 2, 99)),
        (None, 0, "a", 0, 0),
    ]
    df = inline_table(
        spark, [case[:4] for case in cases], "a string, i int, b string, j int"
    )
    assert_same_rows(with_common_extension(df, "a", "i", "b", "j").collect(), cases)
