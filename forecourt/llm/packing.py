"""Pack examples into training sequences subject to multiple capacity limits.

Each sequence is a bin with three capacities: tokens, segments and loss tokens (tokens that
contribute to the loss). It is filled using the dot-product heuristic for vector bin packing
(Panigrahy et al., "Heuristics for vector bin packing", 2011): among the examples that fit, pick the
one whose demand vector has the largest dot product with the remaining capacity. Each task packs its
own partition using a bounded pool, so no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import Columns, rows_to_column_batches, map_chunks
from forecourt.llm.columns import get_column_type, sanitize_utf8
from forecourt.llm.tokenizing import BYTE_BPE, ID_TYPE, TextEncoder, VocabularyFile

_POOL_SIZE = 1024


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


class Segment(NamedTuple):
    """Consecutive tokens of one example. The first ``silent`` tokens are masked from the loss."""

    example_id: object
    example_tokens: int
    start: int
    ids: np.ndarray
    silent: int

    @property
    def demand(self) -> tuple[int, int, int]:
        """The capacity this segment uses, as ``(tokens, segments, loss_tokens)``."""
        return len(self.ids), 1, len(self.ids) - self.silent

    def cut(self, length: int) -> tuple["Segment", "Segment"]:
        """Split the segment into its first ``length`` tokens and the remainder."""
        example_id, example_tokens, start, ids, n_masked = self
        return (
            Segment(
                example_id, example_tokens, start, ids[:length], min(n_masked, length)
            ),
            Segment(
                example_id,
                example_tokens,
                start + length,
                ids[length:],
                max(n_masked - length, 0),
            ),
        )


def pack_examples(
    examples: DataFrame,
    limits: PackingLimits = PackingLimits(),
    example_id: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    fill_gaps_from: int | None = None,
    tokenizer: str = BYTE_BPE,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and pack examples into one row per sequence, using each token exactly once.

    An example consists of its ``prompt``, which is masked from the loss, followed by its ``text``
    and ``end_id``. It is split only if it exceeds a limit on its own, or to fill a gap of at least
    ``fill_gaps_from`` tokens where no whole example fits. Leave ``fill_gaps_from`` unset for
    instruction data, and set it for plain documents.

    Each row has ``sequence_id``, ``n_tokens``, ``n_loss_tokens``, the unpadded ``token_ids`` as
    little-endian 32-bit integers, and ``segments``. Each segment records its example's id and token
    count, its ``start`` in the example, its ``offset`` in the sequence, its ``length``, and how
    many trailing tokens contribute to the loss. The packing depends on the input partitioning.

    A null text or prompt is treated as empty, so every row yields at least ``end_id``. Null and
    duplicate ids are passed through, and rows are not deduplicated. No other column is read.
    """
    vocabulary = VocabularyFile(examples.sparkSession, tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        segments = _tokenize(batches, vocabulary, end_id)
        first_id = TaskContext.get().partitionId() << 33
        sequences = enumerate(
            fill_sequences(segments, limits, fill_gaps_from), first_id
        )
        rows = (
            _build_sequence_row(sequence_id, sequence)
            for sequence_id, sequence in sequences
        )
        return rows_to_column_batches(rows, lambda row: len(row["token_ids"]))

    inputs = examples.select(
        F.col(example_id).alias("id"),
        sanitize_utf8(prompt or F.lit("")).alias("prompt"),
        sanitize_utf8(text).alias("text"),
    )
    schema = f"""
        sequence_id long, n_tokens int, n_loss_tokens int, token_ids binary,
        segments array<struct<
            example_id: {get_column_type(examples, example_id)}, example_tokens: long,
            start: long, offset: long, length: long, loss_tokens: long
        >>"""
    return map_chunks(inputs, pack_partition, schema)


def fill_sequences(
    segments: Iterable[Segment],
    limits: PackingLimits,
    fill_gaps_from: int | None = None,
) -> Iterator[list[Segment]]:
    """Pack a stream of examples into sequences, selecting from a pool of pending segments."""
    pool: list[Segment] = []
    for segment in segments:
        while (
            max_length := min(limits.tokens, segment.silent + limits.loss_tokens)
        ) < len(segment.ids):
            head, segment = segment.cut(max_length)
            if max_length == limits.tokens:
                yield [head]
            else:
                pool.append(head)
        pool.append(segment)
        if len(pool) >= _POOL_SIZE:
            yield from _drain_pool(pool, limits, fill_gaps_from, leave=_POOL_SIZE // 2)
    yield from _drain_pool(pool, limits, fill_gaps_from, leave=0)


def _drain_pool(
    pool: list[Segment], limits: PackingLimits, fill_gaps_from: int | None, leave: int
) -> Iterator[list[Segment]]:
    """Yield packed sequences from the pool until at most ``leave`` segments remain."""
    capacity = np.array(astuple(limits), float)
    demands = (
        np.array([segment.demand for segment in pool], float).reshape(-1, 3).T.copy()
    )
    tokens, _, loss_tokens = demands
    is_pending = np.ones(len(pool), bool)
    while np.count_nonzero(is_pending) > leave:
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1]:
            scores = (remaining / capacity**2) @ demands
            fits = is_pending & (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
            best = (scores * fits).argmax()
            if fits[best]:
                selected, is_pending[best] = pool[best], False
            else:
                best = (scores * is_pending).argmax()
                gap = int(min(remaining[0], pool[best].silent + remaining[2]))
                if (
                    fill_gaps_from is None
                    or not is_pending[best]
                    or gap < max(fill_gaps_from, 1)
                ):
                    break
                selected, pool[best] = pool[best].cut(gap)
                demands[:, best] = pool[best].demand
            sequence.append(selected)
            remaining -= selected.demand
        yield sequence
    pool[:] = [segment for segment, pending in zip(pool, is_pending) if pending]


def _tokenize(
    batches: Iterator[pa.RecordBatch], vocabulary: VocabularyFile, end_id: int
) -> Iterator[Segment]:
    end_token = np.array([end_id], ID_TYPE)
    for batch in batches:
        encoded = (
            vocabulary.load(TextEncoder).encode(batch[name])
            for name in ("prompt", "text")
        )
        prompts, texts = (np.split(ids, offsets[1:-1]) for ids, offsets in encoded)
        for example_id, prompt, text in zip(batch["id"].to_pylist(), prompts, texts):
            ids = np.concatenate([prompt, text, end_token])
            yield Segment(example_id, len(ids), 0, ids, len(prompt))


def _build_sequence_row(sequence_id: int, sequence: list[Segment]) -> dict:
    segments, offset, total_loss_tokens = [], 0, 0
    for segment in sequence:
        length, _, loss_tokens = segment.demand
        source_fields = segment.example_id, segment.example_tokens, segment.start
        segments.append((*source_fields, offset, length, loss_tokens))
        offset += length
        total_loss_tokens += loss_tokens
    return {
        "sequence_id": sequence_id,
        "n_tokens": offset,
        "n_loss_tokens": total_loss_tokens,
        "token_ids": b"".join([segment.ids for segment in sequence]),
        "segments": segments,
    }
