"""Exact substring deduplication across a corpus, using super-k-mer partitioning.

A *window* is a fixed number of consecutive words, and its *minimiser* is the smallest hash of its
short n-grams. Identical windows share a minimiser, and adjacent windows usually do. Each *run* of
adjacent windows with the same minimiser (a super-k-mer) is shuffled to that minimiser's bucket as
one packed string, where sorting gives exact window counts. Each word is shuffled about three times
instead of once per window. See Deorowicz et al., "KMC 2", Bioinformatics 31 (2015).

Skew handling keeps each bucket small enough for one task. A statistics pass finds *hot* minimisers,
whose windows are partitioned by their own hashes, and packed strings are deduplicated map-side.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import unique_column_name
from forecourt.llm import arrays
from forecourt.llm.batches import Columns, add_columns, to_record_batch, map_chunks
from forecourt.llm.columns import sanitize_utf8
from forecourt.llm.steps import materialize
from forecourt.llm.word_codes import MAX_CODES, WordCodes, packed_word_ids
from forecourt.llm.words import Words

_MINIMISER_WORDS = 4

# Size of the bitmap that flags hot minimisers. A false positive splits a minimiser unnecessarily
# but does not affect the result.
_HOT_KEY_FILTER_BITS = 1 << 26

_MAX_CACHED_STRINGS = 100_000

# A word is eligible for dictionary encoding if it occurs twice within a chunk of this size.
_STATS_CHUNK_BYTES = 4 << 20

# A null `packed` means a known duplicate. A null `first` means a representative of such duplicates.
_RUNS_SCHEMA = (
    "bucket int, packed binary, id_hash long, text_hash int, first int, windows int"
)
_SPANS_SCHEMA = "id_hash long, text_hash int, first int, windows int"
_RUNS_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "packed": pa.binary(),
        "id_hash": pa.int64(),
        "text_hash": pa.int32(),
        "first": pa.int32(),
        "windows": pa.int32(),
    }
)


@dataclass(frozen=True)
class _CorpusStats:
    """Broadcast corpus statistics, bounded in size by `MAX_CODES` and `_HOT_KEY_FILTER_BITS`."""

    codes: WordCodes
    cells: np.ndarray
    bits: np.ndarray

    def crowded(self, minimisers: np.ndarray) -> np.ndarray:
        """Return the indices of the minimisers flagged as hot keys."""
        cells, bits = np.divmod(
            (minimisers & np.uint64(_HOT_KEY_FILTER_BITS - 1)).astype(np.int64), 64
        )
        hits, positions = arrays.search_sorted_keys(self.cells, cells)
        return hits[(self.bits[positions] >> bits[hits]) & 1 == 1]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    doc_id: str = "doc_id",
    text: str = "text",
    hot_key_threshold: int = 2048,
) -> DataFrame:
    """Remove from ``text`` every word covered by a duplicated window of ``window`` words.

    All occurrences are removed, including those within one document. Duplicates are detected on the
    original input, and the remaining text keeps its whitespace. Adds or overwrites ``n_words`` and
    ``n_removed``. Minimisers with more than ``hot_key_threshold`` runs are split across buckets,
    which affects execution but not the result.

    All rows are preserved. Null text stays null and has zero words, and text shorter than the
    window is unchanged. Ids may be null or non-unique; duplicate rows count as duplicated text.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    join_keys = {"id_hash": F.xxhash64(doc_id), "text_hash": F.hash(text)}
    texts = docs.select(
        sanitize_utf8(text).alias("text"),
        *(join_keys[name].alias(name) for name in join_keys),
    )

    stats = docs.sparkSession.sparkContext.broadcast(
        _collect_corpus_stats(texts, window, hot_key_threshold)
    )
    # A run's bucket depends on neighbouring rows, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("text_hash", "id_hash", "text")
    runs = map_chunks(
        sorted_texts, partial(_emit_runs, window=window, census=stats), _RUNS_SCHEMA
    )
    buckets = runs.repartition("bucket").sortWithinPartitions("bucket")
    spans = map_chunks(
        buckets, partial(_emit_repeated_spans, window=window), _SPANS_SCHEMA
    )
    doc_spans = materialize(
        spans.groupBy(*join_keys).agg(F.collect_set(F.struct("first", "windows")))
    )
    stats.unpersist()

    temp_cols = [unique_column_name(docs, f"_{name}") for name in (*join_keys, "spans")]
    join_condition = [
        value == F.col(name) for value, name in zip(join_keys.values(), temp_cols)
    ]
    # Spans grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    return add_columns(
        docs.join(
            doc_spans.toDF(*temp_cols).hint("shuffle_hash"), join_condition, "left"
        ),
        {"text": sanitize_utf8(text), "spans": F.col(temp_cols[-1])},
        partial(_remove_spans, window=window, name=text),
        f"`{text}` string, n_words long, n_removed long",
    ).drop(*temp_cols)


def _collect_corpus_stats(
    texts: DataFrame, window: int, hot_key_threshold: int
) -> _CorpusStats:
    """Collect hot minimisers and frequent words in a single pass."""
    count_fn = partial(_count_minimisers_and_words, window=window)
    schema = "hash long, word binary, count long"
    partial_counts = map_chunks(
        texts.select("text"), count_fn, schema, _STATS_CHUNK_BYTES
    )
    totals = partial_counts.groupBy("hash", "word").agg(F.sum("count").alias("count"))
    is_word = F.col("word").isNotNull()
    bit = F.pmod("hash", F.lit(_HOT_KEY_FILTER_BITS))
    cell = F.when(is_word, F.pmod("hash", F.lit(MAX_CODES))).otherwise(
        F.shiftright(bit, 6)
    )
    cells = (
        totals.filter(is_word | (F.col("count") > hot_key_threshold))
        .groupBy(is_word.alias("is_word"), cell.alias("cell"))
        .agg(
            F.max(F.struct("count", "hash", "word")).alias("top"),
            F.bit_or(F.expr("shiftleft(1L, int(hash & 63))")).alias("bits"),
        )
        .select("is_word", "cell", "bits", "top.*")
        .toArrow()
    )
    words = cells.filter(pc.field("is_word")).sort_by([("count", "descending")])
    hot_cells = cells.filter(~pc.field("is_word")).sort_by("cell")
    codes = WordCodes(
        words["word"].combine_chunks(), words["hash"].to_numpy().view(np.uint64)
    )
    return _CorpusStats(
        codes, hot_cells["cell"].to_numpy(), hot_cells["bits"].to_numpy()
    )


def _count_minimisers_and_words(
    pieces: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    for batch in pieces:
        words = Words(batch["text"])
        _, row_indices, minimisers = _compute_minimisers(words, window)
        run_starts, _ = _find_window_runs(row_indices, minimisers, window)
        hashes, counts = np.unique(minimisers[run_starts], return_counts=True)
        yield {
            "hash": hashes.view(np.int64),
            "word": pa.nulls(len(hashes)),
            "count": counts,
        }

        counts = np.bincount(words.ids)
        is_code_candidate = (counts > 1) & (
            pc.binary_length(words.distinct).to_numpy() <= 32
        )
        yield {
            "hash": words.distinct_hashes[is_code_candidate].view(np.int64),
            "word": words.distinct.filter(is_code_candidate),
            "count": counts[is_code_candidate],
        }


def _compute_minimisers(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starting word index, row index and minimiser of each window."""
    ngram_size = min(_MINIMISER_WORDS, window)
    window_starts, counts = words.windows(window)
    minima = arrays.rolling_min(
        arrays.rolling_hash(words.hashes, ngram_size), window - ngram_size + 1
    )
    return window_starts, arrays.parent_indices(counts), minima[window_starts]


def _find_window_runs(
    row_indices: np.ndarray, keys: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find same-key window runs, splitting long ones (periodic text) to keep strings short."""
    run_starts, lengths = arrays.find_runs(row_indices, keys)
    n_splits = -(-lengths // max_length)
    run_starts = np.repeat(run_starts, n_splits) + max_length * arrays.concat_ranges(
        0, n_splits
    )
    return run_starts, np.diff(run_starts, append=len(keys))


def _emit_runs(
    pieces: Iterator[pa.RecordBatch], window: int, census: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Split texts into runs, deduplicating packed strings within the task before the shuffle."""
    emitted: set[bytes] = set()
    for batch in pieces:
        unique, duplicates, representatives = _deduplicate_runs(
            _pack_runs(batch, window, census.value)
        )
        strings = arrays.to_objects(representatives["packed"])
        yield unique
        yield representatives.filter(
            np.array([string not in emitted for string in strings], bool)
        )
        salted_buckets = duplicates["bucket"].to_numpy() + np.arange(
            len(duplicates), dtype=np.int32
        )
        yield _replace_run_columns(
            duplicates,
            bucket=pa.array(salted_buckets),
            packed=pa.nulls(len(duplicates)),
        )
        if len(emitted) > _MAX_CACHED_STRINGS:
            emitted.clear()
        emitted.update(strings)


def _pack_runs(
    piece: pa.RecordBatch, window: int, census: _CorpusStats
) -> pa.RecordBatch:
    words = Words(piece["text"])
    window_starts, row_indices, keys = _compute_minimisers(words, window)
    if len(hot_indices := census.crowded(keys)):
        keys[hot_indices] = arrays.rolling_hash(words.hashes, window)[
            window_starts[hot_indices]
        ]
    run_starts, lengths = _find_window_runs(row_indices, keys, window)
    window_starts = window_starts[run_starts]
    row_indices = row_indices[run_starts]

    data, offsets = census.codes.pack(words)
    packed = data.tobytes()
    bounds = zip(
        offsets[window_starts].tolist(),
        offsets[window_starts + lengths + window - 1].tolist(),
    )
    columns = {
        "bucket": keys[run_starts].astype(np.int32),
        "packed": [packed[start:end] for start, end in bounds],
        "id_hash": piece["id_hash"].take(row_indices),
        "text_hash": piece["text_hash"].take(row_indices),
        "first": window_starts - words.offsets[row_indices],
        "windows": lengths,
    }
    return to_record_batch(columns, _RUNS_ARROW_SCHEMA)


def _deduplicate_runs(
    runs: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch, pa.RecordBatch]:
    """Return unique runs, duplicate runs and one representative per duplicated packed string."""
    string_ids = runs["packed"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        string_ids, return_index=True, return_counts=True
    )
    representatives = runs.take(first_indices[counts > 1])
    return (
        runs.filter(counts[string_ids] == 1),
        runs.filter(counts[string_ids] > 1).drop_null(),
        _replace_run_columns(representatives, first=pa.nulls(len(representatives))),
    )


def _emit_repeated_spans(
    pieces: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicated windows. The input runs must be sorted by bucket."""
    pending = pa.RecordBatch.from_pylist([], _RUNS_ARROW_SCHEMA)
    for batch in pieces:
        batch = to_record_batch(batch, _RUNS_ARROW_SCHEMA)
        yield batch.filter(batch["packed"].is_null())
        incoming = batch.filter(batch["packed"].is_valid())
        unique, duplicates, representatives = _deduplicate_runs(
            pa.concat_batches([pending, incoming])
        )
        yield duplicates
        runs = pa.concat_batches([unique, representatives])
        in_last_bucket = runs["bucket"].to_numpy() == batch["bucket"][-1].as_py()
        yield _find_repeated_spans(runs.filter(~in_last_bucket), window)
        pending = runs.filter(in_last_bucket)
    yield _find_repeated_spans(pending, window)


def _find_repeated_spans(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find duplicated spans in complete buckets, comparing windows by hash and then by content."""
    if len(runs) == 0:
        return runs
    ids = packed_word_ids(runs["packed"])
    counts = runs["windows"].to_numpy()
    offsets = arrays.lengths_to_offsets(counts + window - 1)
    starts = arrays.concat_ranges(offsets[:-1], counts)
    starts = starts[
        arrays.duplicate_mask(arrays.rolling_hash(arrays.mix64(ids), window)[starts])
    ]
    contents = sliding_window_view(ids, window)[starts].view(
        f"V{window * ids.itemsize}"
    )
    starts = starts[arrays.duplicate_mask(contents.ravel())]

    run_indices = np.searchsorted(offsets, starts, "right") - 1
    span_starts, lengths = arrays.find_runs(
        run_indices, starts - np.arange(len(starts))
    )
    spans = runs.take(run_indices[span_starts])
    first_word = pc.add(
        spans["first"], starts[span_starts] - offsets[run_indices[span_starts]]
    )
    return _replace_run_columns(
        spans, first=first_word, windows=pa.array(lengths)
    ).drop_null()


def _remove_spans(piece: pa.RecordBatch, window: int, name: str) -> Columns:
    """Remove the words in each span and the whitespace after them (before them at end of text)."""
    words = Words(piece["text"])
    spans = piece["spans"].flatten()
    span_counts = pc.list_value_length(piece["spans"]).fill_null(0).to_numpy()
    span_starts = (
        np.repeat(words.offsets[:-1], span_counts) + spans.field("first").to_numpy()
    )
    span_ends = span_starts + spans.field("windows").to_numpy() + window - 1
    is_removed = arrays.interval_mask(span_starts, span_ends, len(words.starts))
    n_removed = arrays.segment_sums(is_removed, words.offsets)

    replacements = []
    for row in np.flatnonzero(n_removed):
        first, end = words.offsets[row : row + 2]
        bounds = np.r_[
            words.bounds[row], words.starts[first + 1 : end], words.bounds[row + 1]
        ]
        remaining_text = b"".join(
            words.data[bounds[start] : bounds[start + length]].tobytes()
            for start, length in zip(*arrays.find_runs(is_removed[first:end]))
            if not is_removed[first + start]
        )
        replacements.append(
            remaining_text.rstrip() if is_removed[end - 1] else remaining_text
        )
    texts = piece["text"]
    texts = pc.replace_with_mask(
        texts, pa.array(n_removed > 0), pa.array(replacements, texts.type)
    )
    return {name: texts, "n_words": words.counts, "n_removed": n_removed}


def _replace_run_columns(runs: pa.RecordBatch, **changes: pa.Array) -> pa.RecordBatch:
    return to_record_batch(
        dict(zip(runs.column_names, runs.columns)) | changes, _RUNS_ARROW_SCHEMA
    )
