"""Text quality rules based on fertility metrics from public tokenizers.

A tokenizer trained on prose encodes prose in few tokens. Markup, all-caps text and broken encodings
need more tokens or trigger byte fallback, and keyword-stuffed text has low token diversity. Normal
ranges depend on language and script, so tolerance bands are fitted per language and script, without
sampling.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from forecourt.functions.columns import unique_column_name
from forecourt.llm import arrays
from forecourt.llm.batches import Columns, add_columns
from forecourt.llm.columns import sanitize_utf8
from forecourt.llm.steps import materialize
from forecourt.llm.text_statistics import compute_text_statistics
from forecourt.llm.tokenizing import (
    BYTE_BPE,
    PIECE_BPE,
    TextEncoder,
    VocabularyFile,
    WordCache,
    flatten_ids,
)
from forecourt.llm.words import Words
from forecourt.operators.joins import skew_join

# Letters of any other script count as "Other". A text without letters has the script "None".
SCRIPTS = (
    *(
        "Latin",
        "Cyrillic",
        "Greek",
        "Arabic",
        "Hebrew",
        "Devanagari",
        "Bengali",
        "Tamil",
    ),
    *("Thai", "Han", "Hiragana", "Katakana", "Hangul"),
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class ToleranceBand:
    """The accepted range of a metric within a group of documents.

    The band extends ``spread`` interquartile ranges from the group's median, with minimum margins
    of ``below`` and ``above``. Metrics are noisier for short texts, so those margins are widened by
    ``noise / sqrt(n_words)``. ``lowest`` and ``highest`` are hard limits that guard against groups
    made up entirely of low-quality documents.
    """

    below: float
    above: float
    noise: float
    lowest: float
    highest: float
    spread: float = 3.0

    def accepts(self, value: Column, quartiles: Column, n_words: Column) -> Column:
        """Check whether the value is within the band, given the group's three quartiles."""
        median = quartiles[1]
        iqr_margin = self.spread * (quartiles[2] - quartiles[0])
        noise_margin = self.noise / F.sqrt(F.greatest(n_words, F.lit(1)))
        lower_bound = median - F.greatest(iqr_margin, self.below + noise_margin)
        upper_bound = median + F.greatest(iqr_margin, self.above + noise_margin)
        return value.between(lower_bound, upper_bound) & value.between(
            self.lowest, self.highest
        )


TOLERANCE_BANDS = {
    "chars_per_token": ToleranceBand(
        below=0.6, above=1.5, noise=1.5, lowest=0.2, highest=12
    ),
    "letters_per_piece": ToleranceBand(
        below=0.28, above=1.5, noise=1.2, lowest=0.3, highest=12
    ),
    "byte_fallback_share": ToleranceBand(
        below=1, above=0.05, noise=0.3, lowest=0, highest=0.8
    ),
    "token_entropy": ToleranceBand(below=0.6, above=16, noise=6, lowest=3, highest=16),
}


def measure_fertility(
    docs: DataFrame,
    text: str = "text",
    tokenizer: str = BYTE_BPE,
    piece_model: str = PIECE_BPE,
) -> DataFrame:
    """Add the `BASE_COUNTS`, the dominant ``script`` and four tokenizer metrics for each text.

    ``chars_per_token`` and ``token_entropy`` (in bits) come from a byte-level tokenizer.
    ``letters_per_piece`` (including digits) and ``byte_fallback_share`` come from a SentencePiece
    model applied to each word. Null text is treated as empty, and metrics are 0 when there are no
    tokens. All rows are preserved, and existing columns with these names are overwritten.
    """
    byte_vocab, piece_vocab = (
        VocabularyFile(docs.sparkSession, file) for file in (tokenizer, piece_model)
    )

    def compute_metrics(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        counts = compute_text_statistics(words)
        n_chars, n_letters, scripts = _character_stats(words)
        ids, offsets = byte_vocab.load(TextEncoder).encode(batch["text"])
        n_pieces, n_byte_pieces = piece_vocab.load(_PieceCounter).count(words)
        return {
            **counts,
            "script": scripts,
            "chars_per_token": n_chars / np.maximum(np.diff(offsets), 1),
            "token_entropy": _entropy(ids, offsets),
            "letters_per_piece": (n_letters + counts["n_digits"])
            / np.maximum(n_pieces, 1),
            "byte_fallback_share": n_byte_pieces / np.maximum(n_pieces, 1),
        }

    fields = [
        *(f"{name} long" for name in BASE_COUNTS),
        *(f"{name} double" for name in TOLERANCE_BANDS),
    ]
    schema = ", ".join([*fields, "script string"])
    return add_columns(docs, {"text": sanitize_utf8(text)}, compute_metrics, schema)


def apply_fertility_rules(
    metrics_df: DataFrame,
    language: str | None = "lang",
    bands: Mapping[str, ToleranceBand] = TOLERANCE_BANDS,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``base_failed``, ``failed_bands`` and ``kept`` to the output of `measure_fertility`.

    A text fails the base rules if it has too few words (including null and empty texts) or too many
    repeated words. Bands are fitted per language and script on the remaining rows, including
    duplicates. A null language forms its own group per script. Band limits are inclusive.

    The input is materialized to avoid tokenizing twice, so drop unneeded columns first.
    """
    metrics_df = materialize(metrics_df)
    group_col = unique_column_name(metrics_df, "_group")
    quartiles_col = unique_column_name(metrics_df, "_quartiles")
    keyed_df = metrics_df.withColumn(
        group_col, F.concat_ws("/", "script", language or F.lit(""))
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    stats = (_quartiles(name, band).alias(name) for name, band in bands.items())
    stats = (
        keyed_df.filter(~base_failed)
        .groupBy(group_col)
        .agg(F.struct(*stats).alias(quartiles_col))
    )
    joined_df = skew_join(
        keyed_df,
        materialize(stats),
        [group_col],
        "left",
        salt_by=[*BASE_COUNTS, *bands],
    )

    def flag_violation(name: str) -> Column:
        in_band = bands[name].accepts(
            F.col(name), F.col(quartiles_col)[name], F.col("n_words")
        )
        return F.when(~in_band, F.lit(name))

    failed_bands = F.array_compact(F.array(*map(flag_violation, bands)))
    passes_rules = ~base_failed & (F.size(failed_bands) == 0)
    result_cols = {
        "base_failed": base_failed,
        "failed_bands": failed_bands,
        "kept": passes_rules,
    }
    return joined_df.withColumns(result_cols).drop(group_col, quartiles_col)


def _quartiles(name: str, band: ToleranceBand) -> Column:
    """Compute exact quartiles of a metric rounded to two decimals.

    Spark keeps a count per distinct value, so rounding keeps each group's aggregation state small.
    """
    hundredths = F.floor(100 * F.least(name, F.lit(band.highest)) + 0.5)
    return F.percentile(hundredths / 100, [0.25, 0.5, 0.75])


class _PieceCounter:
    def __init__(self, content: bytes):
        model = SentencePieceProcessor(model_proto=content)
        self._is_byte = np.array(
            [model.is_byte(piece) for piece in range(model.vocab_size())]
        )
        self._cache = WordCache(
            lambda words: flatten_ids(model.encode(words, num_threads=1))
        )

    def count(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and byte-fallback piece counts for each text."""
        ids, offsets = self._cache.ids(words.distinct, words.ids)
        offsets = offsets[words.offsets]
        return np.diff(offsets), arrays.segment_sums(self._is_byte[ids], offsets)


def _entropy(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lengths = np.diff(offsets)
    doc_token_keys = np.sort(arrays.parent_indices(lengths) << 32 | ids)
    starts, counts = arrays.find_runs(doc_token_keys)
    doc_indices = doc_token_keys[starts] >> 32
    probs = counts / lengths[doc_indices]
    return np.bincount(doc_indices, probs * np.log2(1 / probs), len(lengths)).astype(
        float
    )


def _character_stats(words: Words) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Return the code point count, letter count and dominant script for each text.

    Ties go to the script listed first in `SCRIPTS`.
    """
    names = np.array(["None", *SCRIPTS, "Other"])
    code_points, offsets = arrays.decode_code_points(words.data, words.bounds)
    lengths = np.diff(offsets)
    bins = (
        np.repeat(np.arange(len(lengths)) * len(names), lengths)
        + _build_script_table()[code_points]
    )
    counts = np.bincount(bins, minlength=len(lengths) * len(names)).reshape(
        -1, len(names)
    )
    counts[:, 0] = 0
    return lengths, counts.sum(axis=1), names[counts.argmax(axis=1)].tolist()


@cache
def _build_script_table() -> np.ndarray:
    """Map each code point to its script index, or 0 if it is not a letter or mark."""
    characters = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    letter_pattern = r"[\p{L}\p{M}]"
    script_pattern = "|".join(
        rf"([{letter_pattern}&&\p{{Script={name}}}]+)" for name in SCRIPTS
    )
    table = np.zeros(len(characters), np.uint8)
    for match in regex.finditer(
        rf"(?V1)(?={letter_pattern})(?:{script_pattern}|(.))", characters
    ):
        table[match.start() : match.end()] = match.lastindex
    return table
