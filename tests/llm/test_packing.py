"""Test that sequence packing includes each token once, respects limits and needs little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.packing import PackingLimits, Segment, fill_sequences, pack_examples
from forecourt.llm.tokenizing import BYTE_BPE
from forecourt.sources.inputs import inline_table
from tests.helpers import final_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    load_reference_tokenizer,
    random_text,
    read_sample_rows,
    with_extra_columns,
)


def make_examples(token_counts) -> list[Segment]:
    """Build one example for each (masked token count, loss token count) pair."""
    return [
        Segment(
            example_id, n_masked + n_loss, 0, np.arange(n_masked + n_loss), n_masked
        )
        for example_id, (n_masked, n_loss) in enumerate(token_counts)
    ]


@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 40)), max_size=40),
    st.builds(PackingLimits, st.integers(1, 50), st.integers(1, 5), st.integers(1, 50)),
    st.none() | st.integers(0, 9),
)
def test_packs_each_token_once_within_limits(token_counts, limits, fill_gaps_from):
    segments_by_example = defaultdict(list)
    for sequence in fill_sequences(make_examples(token_counts), limits, fill_gaps_from):
        n_tokens, n_segments, n_loss_tokens = np.sum(
            [segment.demand for segment in sequence], axis=0
        )
        assert 0 < n_tokens <= limits.tokens and n_segments <= limits.segments
        assert n_loss_tokens <= limits.loss_tokens
        for segment in sequence:
            segments_by_example[segment.example_id].append(segment)
    for example_id, (n_masked, n_loss) in enumerate(token_counts):
        segments = sorted(
            segments_by_example[example_id], key=lambda segment: segment.start
        )
        assert all(segment.start == segment.ids[0] for segment in segments)
        assert [token_id for segment in segments for token_id in segment.ids] == list(
            range(n_masked + n_loss)
        )
        assert sum(segment.silent for segment in segments) == n_masked
        fits_in_sequence = (
            n_masked + n_loss <= limits.tokens and n_loss <= limits.loss_tokens
        )
        assert len(segments) == 1 or not fits_in_sequence or fill_gaps_from is not None


def test_packs_long_prompt_and_long_answer_examples_together():
    long_prompts = [(48, 2)] * 1500
    long_answers = [(2, 48)] * 1500
    interleaved = [
        counts for pair in zip(long_answers, long_prompts) for counts in pair
    ]
    assert (
        len(list(fill_sequences(make_examples(interleaved), PackingLimits(100, 8, 50))))
        == 1500
    )


def test_rejects_zero_limit():
    with pytest.raises(ValueError):
        PackingLimits(loss_tokens=0)


def test_instruction_examples_are_not_split_and_prompts_are_masked(spark):
    # Synthetic prompts and answers.
    rows = [*[("a", "Say hi.", " Hi.")] * 2, (None, None, "x"), ("b", "Why?", None)]
    examples_df = inline_table(spark, rows, "key string, ask string, reply string")
    examples_df = with_extra_columns(examples_df, "text", "id")
    sequences_df = pack_examples(
        examples_df, PackingLimits(8, 2, 4), "key", "reply", "ask", end_id=50256
    )
    assert "Exchange" not in final_plan(sequences_df)

    tokenizer = load_reference_tokenizer(BYTE_BPE)
    actual = Counter()
    for sequence in sequences_df.collect():
        token_ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert len(token_ids) == sequence.n_tokens <= 8 and sequence.n_loss_tokens <= 4
        for segment in sequence.segments:
            segment_tokens = token_ids[segment.offset : segment.offset + segment.length]
            prompt_and_answer = (
                segment_tokens[: -segment.loss_tokens],
                segment_tokens[-segment.loss_tokens : -1],
            )
            actual[
                segment.example_id,
                *map(tokenizer.decode, prompt_and_answer),
                segment_tokens[-1],
            ] += 1
    assert actual == Counter(
        (key, prompt or "", answer or "", 50256) for key, prompt, answer in rows
    )


def assert_valid_manifest(segments, texts: dict) -> float:
    """Validate the packing manifest and return the fraction of sequence capacity used."""
    tokenizer = load_reference_tokenizer(BYTE_BPE)
    doc_offsets = Counter()
    sequence_offsets = Counter()
    token_ids_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts.items()
    }
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = token_ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_offsets[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        doc_offsets[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert (
            segment.offset == sequence_offsets[segment.sequence_id]
            and segment.length > 0
        )
        sequence_offsets[segment.sequence_id] += segment.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(sequence_offsets.values()) <= 1024
    return sequence_offsets.total() / (1024 * len(sequence_offsets))


def test_job_packs_sample_data_with_little_padding(spark, small):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(small, "documents")}
    assert (
        assert_valid_manifest(queries.packed_documents(spark, small).collect(), texts)
        > 0.995
    )


def test_manifest_handles_edge_cases_multiple_partitions_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(40_000)]
    segments = queries.build_packing_manifest(
        make_documents(spark, texts).repartition(5)
    ).collect()
    assert_valid_manifest(segments, dict(enumerate(texts)))
    assert queries.build_packing_manifest(make_documents(spark, [])).isEmpty()
