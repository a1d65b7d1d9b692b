"""Word, line, character class and repetition counts, computed in one pass over each text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.functions.columns import ColumnOrName
from forecourt.llm import arrays
from forecourt.llm.batches import add_columns
from forecourt.llm.columns import sanitize_utf8
from forecourt.llm.words import Words

# Maps each output column to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_bars": "|",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
    "n_stops": ".",
    "n_commas": ",;:",
}

STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
    "n_stutters",
    *_CHARACTER_CLASSES,
)


def with_text_statistics(docs: DataFrame, text: ColumnOrName = "text") -> DataFrame:
    """Add or overwrite the `compute_text_statistics` columns. All counts are 0 for null text."""
    return add_columns(
        docs,
        {"text": sanitize_utf8(text)},
        lambda batch: compute_text_statistics(Words(batch["text"])),
        ", ".join(f"{name} long" for name in STATISTICS),
    )


def compute_text_statistics(words: Words) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` for each text. Besides the character class counts, these include:

    - ``word_chars``: code points in words.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``n_stutters``: words identical to the preceding word.
    """
    row_indices = arrays.parent_indices(words.counts)
    ids = words.ids
    histogram = _byte_histogram(words)
    continuation_bytes = histogram[:, 0x80:0xC0].sum(axis=1)
    row_word_keys = np.sort(row_indices << 32 | ids)
    adjacent_repeats = np.flatnonzero(
        (ids[1:] == ids[:-1]) & (row_indices[1:] == row_indices[:-1])
    )
    n_lines, n_dup_lines = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": arrays.segment_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_distinct_words": np.diff(
            np.searchsorted(arrays.find_runs(row_word_keys)[0], words.offsets)
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_stutters": np.diff(np.searchsorted(adjacent_repeats, words.offsets)),
        **{
            name: histogram[:, list(characters.encode())].sum(axis=1)
            for name, characters in _CHARACTER_CLASSES.items()
        },
    }


def _byte_histogram(words: Words) -> np.ndarray:
    """Return byte frequencies per text, excluding ASCII whitespace and lowercase letters."""
    positions = np.flatnonzero(
        (words.data > 32) & (words.data - np.uint8(ord("a")) >= 26)
    )
    row_indices = arrays.parent_indices(
        np.diff(np.searchsorted(positions, words.bounds))
    )
    n_bins = 256 * len(words.counts)
    return np.bincount(
        row_indices * 256 + words.data[positions], minlength=n_bins
    ).reshape(-1, 256)


def _count_lines(words: Words) -> np.ndarray:
    counts = []
    for text in arrays.to_objects(arrays.to_binary(words.data, words.bounds)):
        lines = list(filter(bytes.strip, text.split(b"\n")))
        counts.append((len(lines), len(lines) - len(set(lines))))
    return np.array(counts, np.int64).reshape(-1, 2).T


def _count_repeated_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    Each n-gram gets a collision-free key built from its row index and word ids. Keys are
    dictionary-encoded whenever the next step would overflow int64.
    """
    starts, counts = words.windows(ngram_size)
    keys = arrays.parent_indices(counts)
    radix = len(words.distinct)
    for offset in range(ngram_size):
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = (
                pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        keys = keys * radix + words.ids[starts + offset]
    starts = starts[arrays.duplicate_mask(keys)]
    return arrays.segment_sums(
        arrays.interval_mask(starts, starts + ngram_size, len(words.ids)), words.offsets
    )
