"""Test the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import random
import string
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import jaccard_join, queries
from forecourt.llm.components import connected_components
from forecourt.llm.jaccard_join import (
    drop_near_duplicates,
    join_similar_texts,
    find_near_duplicate_groups,
)
from forecourt.llm.parity_sketch import BAND_SLOTS, ShingleSets, SimilarityConfig
from forecourt.llm.steps import temporary_steps
from forecourt.session import settings
from forecourt.sources.inputs import inline_table
from tests.helpers import NO_BROADCAST, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_sample_rows,
    word_ngrams,
    with_extra_columns,
    split_words,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def all_pairs_links(
    texts: dict, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[dict, list[tuple]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(LOWER))
        shingles[doc_id] = (
            set(word_ngrams(words, min(similarity.words, len(words))))
            if words
            else set()
        )
    links = [
        (a, b)
        for a, b in combinations(filter(shingles.get, shingles), 2)
        if 100 * len(shingles[a] & shingles[b])
        >= similarity.percent * len(shingles[a] | shingles[b])
    ]
    return shingles, links


def all_pairs_groups(
    texts: dict, similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    shingles, links = all_pairs_links(texts, similarity)
    component_ids = reference_components(shingles, links)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus() -> list[str | None]:
    base_text = random_text(150, seed=1)
    shared_suffix = random_text(60, seed=2)
    window_words = random_text(400, seed=3).split()
    return [
        *EDGE_CASE_TEXTS,
        *(text and text.upper() for text in EDGE_CASE_TEXTS),
        *(apply_random_edits(base_text, 1 + seed % 7, seed) for seed in range(90)),
        *[random_text(70, seed=4)] * 40,
        *(
            f"{random_text(seed % 30, seed=seed + 10)} {shared_suffix}"
            for seed in range(60)
        ),
        *(" ".join(window_words[start : start + 100]) for start in range(290, 0, -10)),
        *(
            " ".join(random_text(300, seed=seed).split()[:n])
            for seed in (5, 6)
            for n in (7, 8, 16, 20)
        ),
        *(random_text(n_words, seed=7) for n_words in (52, 68, 90, 196, 260, 346)),
        *(
            apply_random_edits(random_text(30_000, seed=8), n_edits, n_edits)
            for n_edits in (0, 600, 1500)
        ),
    ]


def test_groups_match_brute_force_with_small_blocks_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_WEIGHT", 8000)
    texts = make_corpus()
    with settings(spark, NO_BROADCAST):
        groups_df = find_near_duplicate_groups(make_documents(spark, texts))
    assert collect_sorted_tuples(groups_df) == all_pairs_groups(dict(enumerate(texts)))


def test_supports_custom_shingle_size_and_threshold(spark):
    texts = [random_text(2 + seed % 12, seed, vocabulary=5) for seed in range(120)]
    similarity = SimilarityConfig(words=2, percent=60)
    groups_df = find_near_duplicate_groups(make_documents(spark, texts), similarity)
    assert collect_sorted_tuples(groups_df) == all_pairs_groups(
        dict(enumerate(texts)), similarity
    )


def test_deduplication_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    a, b, c = (random_text(40, seed) for seed in range(3))
    rows = [
        *[(None, a), (5, a)] * 2,
        (6, f"{a} more"),
        (6, b),
        (7, b),
        (8, None),
        (9, c),
    ]
    extra_columns = ["_place", "component_id", "node", "id", "size"]
    docs_df = with_extra_columns(
        inline_table(spark, rows, "doc_id long, text string"), *extra_columns
    )
    expected = [(None, a), (None, a), (5, a), (8, None), (9, c)]
    assert collect_sorted_tuples(drop_near_duplicates(docs_df)) == [
        (*row, *extra_columns) for row in expected
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_join_links_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_WEIGHT", 8000)
    texts = dict(enumerate([*make_corpus(), f"{random_text(70, seed=4)} tail"]))
    ignored_rows = [(None, texts[40]), (40, texts[40]), (41, ""), (42, None)]
    docs_df = inline_table(
        spark, [*texts.items(), *ignored_rows], "doc_id long, text string"
    )
    with settings(spark, NO_BROADCAST):
        join_result = join_similar_texts(
            with_extra_columns(docs_df, "id", "node", "n_links")
        )

    shingles, links = all_pairs_links(texts)
    canonical_ids = {doc_id: doc_id for doc_id in shingles} | {
        b: a for a, b in links[::-1] if shingles[a] == shingles[b]
    }
    link_counts = Counter(chain.from_iterable(links))
    expected_members = [
        (doc_id, len(shingles[doc_id]), canonical_ids[doc_id], link_counts[doc_id])
        for doc_id in shingles
    ]
    assert collect_sorted_tuples(join_result.members) == expected_members
    assert collect_sorted_tuples(join_result.links) == [
        (
            a,
            b,
            len(shingles[a] & shingles[b]),
            len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]),
        )
        for a, b in links
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]


def test_empty_input_returns_no_links(spark):
    assert all(df.isEmpty() for df in join_similar_texts(make_documents(spark, [])))


def test_job_matches_brute_force_on_sample_data(spark, tiny):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(tiny, "documents")}
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, tiny)
    ) == all_pairs_groups(texts)


@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.integers(0, 60),
    st.integers(2, 100),
    st.randoms(),
)
def test_sets_at_similarity_threshold_share_enough_signatures(
    n_common, split_fraction, cleared_bits, threshold_pct, rng
):
    """Clearing high bits simulates hash skew by concentrating the shingles in a few blocks."""
    similarity = SimilarityConfig(percent=threshold_pct)
    n_different = min(100 * n_common // threshold_pct - n_common, 2000)
    np_rng = np.random.default_rng(rng.getrandbits(32))
    hashes = np_rng.permutation(n_common + n_different).astype(np.uint64)
    hashes |= (
        np_rng.integers(2**64, size=len(hashes), dtype=np.uint64)
        >> cleared_bits
        >> 12
        << 12
    )
    split_index = int(split_fraction * n_different)
    pair = np.sort(hashes[: n_common + split_index]), np.sort(hashes[split_index:])
    shingle_sets = ShingleSets.of_binary(
        pa.array([set_hashes.tobytes() for set_hashes in pair])
    )

    signatures = shingle_sets.signatures(similarity)
    shared_signatures = np.intersect1d(
        *(signatures.values[signatures.owners == set_index] for set_index in (0, 1))
    )
    matches_per_band = np.bincount(
        (shared_signatures % BAND_SLOTS).astype(int), minlength=BAND_SLOTS
    )
    assert (matches_per_band > signatures.spare.max(axis=0)).any()
    assert (
        np.bitwise_count(np.bitwise_xor(*shingle_sets.folded())).sum()
        <= shingle_sets.difference(0, 1)
        == n_different
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-300, 0), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 999)),
        *((rng.randrange(400), rng.randrange(400)) for _ in range(250)),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    with temporary_steps() as materialize:
        components_df = connected_components(
            inline_table(spark, edges, "left long, right long"), materialize
        )
        assert collect_sorted_tuples(components_df) == sorted(
            pair for pair in expected.items() if pair[0] != pair[1]
        )
