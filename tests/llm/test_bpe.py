"""Tests comparing cached and batched byte-pair encoding with the ``tokenizers`` library."""

import json
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from forecourt.llm import queries, tokenizing
from forecourt.llm.bpe import MergeEncoder, MergeTable, decode_ids, encode_texts
from forecourt.llm.tokenizing import BYTE_BPE, WORD_BPE, TextEncoder
from forecourt.sources.inputs import inline_table
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    digest,
    make_documents,
    collect_sorted,
    load_reference_tokenizer,
    random_text,
    read_sample_rows,
    vocabulary_path,
    with_extra_columns,
)

fragments = st.sampled_from(
    [*" \n\t\r.,!*)'<|aZé1\u00a0\u2003\u0301\x1f", "  ", "'s", "the", "<|endoftext|>"]
)
texts = st.lists(
    st.text(max_size=12) | st.lists(fragments, max_size=12).map("".join), max_size=6
)


@cache
def encoders(kind: type, name: str) -> tuple[TextEncoder, Tokenizer]:
    return kind(vocabulary_path(name).read_bytes()), load_reference_tokenizer(name)


def assert_same_ids(kind: type, name: str, values: list[str]) -> None:
    encoder, reference = encoders(kind, name)
    ids, offsets = encoder.encode(pa.array(values, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in values
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@pytest.mark.parametrize("kind", [TextEncoder, MergeEncoder])
@settings(max_examples=300)
@given(values=texts)
@example(values=["\n\n", "0"])
def test_token_ids_match_reference_for_arbitrary_text(kind, name, values):
    assert_same_ids(kind, name, values)


def test_encoder_handles_long_words_and_cache_overflow(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    for seed in range(3):
        long_word = random_text(5000, seed).replace(" ", "")
        assert_same_ids(MergeEncoder, WORD_BPE, [random_text(99, seed), long_word])


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_reference_for_any_rank_order(seed):
    rng, tokens, merges = random.Random(seed), ["a", "b"], set()
    for _ in range(12):
        merges.add(pair := (rng.choice(tokens), rng.choice(tokens)))
        tokens = list(dict.fromkeys([*tokens, "".join(pair)]))
    merges, vocab = rng.sample(sorted(merges), len(merges)), {
        token: i for i, token in enumerate(tokens)
    }
    words = ["".join(rng.choices("ab", k=rng.randrange(1, 15))) for _ in range(200)]

    table = MergeTable(
        np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges])
    )
    word_indices = np.repeat(np.arange(len(words)), list(map(len, words)))
    merged, _ = table.apply(
        np.array([vocab[letter] for letter in "".join(words)]), word_indices
    )
    reference = models.BPE(vocab, merges)
    assert merged.tolist() == [
        token.id for word in words for token in reference.tokenize(word)
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_edge_case_round_trip_matches_reference(spark, name):
    values = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(50_000)]
    tokenizer = load_reference_tokenizer(name)
    docs_df = with_extra_columns(
        make_documents(spark, values), "ids", "decoded", "_computed"
    )
    rows = collect_sorted(decode_ids(encode_texts(docs_df, name), name))
    for row, text in zip(rows, values, strict=True):
        assert row.ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)
        assert (row.text, row["_computed"]) == (text, "_computed")
        assert name == WORD_BPE or row.decoded == (text or "")


def test_decode_skips_null_and_unknown_ids_and_handles_empty_input(spark):
    rows = [(0, None), (1, [64, None, -5, 10**8, 65])]
    ids_df = inline_table(spark, rows, "n int, ids array<int>")
    assert collect_sorted_tuples(decode_ids(ids_df, BYTE_BPE).drop("ids")) == [
        (0, ""),
        (1, "ab"),
    ]
    assert decode_ids(encode_texts(make_documents(spark, []))).isEmpty()


def test_rejects_tokenizer_incompatible_with_per_word_encoding():
    config = json.loads(vocabulary_path(BYTE_BPE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="prefix space"):
        TextEncoder(json.dumps(config).encode())


def test_bpe_round_trip_digests_match_reference(spark, tiny):
    tokenizer = load_reference_tokenizer(WORD_BPE)
    expected = []
    for row in read_sample_rows(tiny, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        )
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, tiny)) == sorted(
        expected
    )
