"""Document fingerprints based on polynomial prefix hashes (Karp and Rabin, 1987).

A single pass hashes every prefix of a text, after which any span can be hashed and compared in
constant time. A binary search over span lengths finds the longest common extension: the length of
the match between two texts starting at a given pair of offsets.

Hashes are computed modulo two 31-bit primes, giving a collision probability of about 1 in 2**62 per
comparison. They are not cryptographic and offer no protection against adversarial input.
"""

from collections.abc import Callable, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, as_column
from forecourt.llm import arrays
from forecourt.llm.batches import Columns, add_columns
from forecourt.llm.columns import sanitize_utf8

# (prime modulus, polynomial base) pairs. Changing these invalidates stored fingerprints.
_HASH_PARAMS = (2_147_483_647, 950_706_376), (2_147_483_629, 1_327_217_885)

# The prefix arrays use 16 bytes per character.
_CHUNK_BYTES = 1 << 19


class PrefixHashes:
    """Prefix hashes for a batch of texts. Offsets (zero-based) and lengths are in code points."""

    def __init__(self, texts: pa.Array):
        code_points, offsets = arrays.decode_code_points(*arrays.from_binary(texts))
        self.lengths = np.diff(offsets)
        self._starts = offsets[:-1]
        self._powers = _power_tables(max(len(code_points), _CHUNK_BYTES).bit_length())
        self._sums = []
        for (prime, _), (powers, _) in zip(_HASH_PARAMS, self._powers):
            terms = (code_points + 1) * powers[: len(code_points)]
            self._sums.append(arrays.lengths_to_offsets(terms - terms // prime * prime))

    def spans(self, starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of one span per text."""
        offsets, hashes = self._starts + starts, 0
        for (prime, _), (_, inverses), sums in zip(
            _HASH_PARAMS, self._powers, self._sums
        ):
            shifted = (sums[offsets + lengths] - sums[offsets]) % prime
            hashes = hashes << 31 | shifted * inverses[offsets] % prime
        return hashes

    def fingerprints(self) -> list[str]:
        """Return the length and hash of each full text as 24 hexadecimal digits."""
        pairs = zip(self.lengths.tolist(), self.spans(0, self.lengths).tolist())
        return [f"{length:08x}{hash_value:016x}" for length, hash_value in pairs]

    def common_extension(
        self,
        other: "PrefixHashes",
        starts: np.ndarray | int,
        other_starts: np.ndarray | int,
    ) -> np.ndarray:
        """Return the number of consecutive matching characters from the given start offsets."""
        limits = np.minimum(self.lengths - starts, other.lengths - other_starts)
        return _longest_match_lengths(
            lambda n: self.spans(starts, n) == other.spans(other_starts, n), limits
        )

    def common_suffix(self, other: "PrefixHashes") -> np.ndarray:
        """Return the length of the longest common suffix for each pair of texts."""
        return _longest_match_lengths(
            lambda n: self.spans(self.lengths - n, n)
            == other.spans(other.lengths - n, n),
            np.minimum(self.lengths, other.lengths),
        )


def with_fingerprints(
    docs: DataFrame,
    text: ColumnOrName = "text",
    others: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add ``n_chars`` and ``fingerprint`` columns, and optionally compare against other texts.

    Each entry in ``others`` adds ``<name>_fingerprint``, the common prefix and suffix lengths
    ``<name>_prefix`` and ``<name>_suffix``, and the similarity score ``<name>_likeness``: the
    fraction of the longer text covered by that prefix and suffix without overlap. The score is 1
    only for identical texts, and is intended for versions that were truncated, extended or edited
    in a single location.

    Null text is treated as empty. All rows are preserved, and existing columns with the output
    names are overwritten.
    """
    names = list(others or {})

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        hashes, *other_hashes = map(PrefixHashes, batch.columns)
        columns = {"n_chars": hashes.lengths, "fingerprint": hashes.fingerprints()}
        for name, other in zip(names, other_hashes):
            prefix = hashes.common_extension(other, 0, 0)
            suffix = hashes.common_suffix(other)
            min_lengths, max_lengths = np.sort([hashes.lengths, other.lengths], axis=0)
            similarity = np.minimum(prefix + suffix, min_lengths) / np.maximum(
                max_lengths, 1
            )
            columns |= {
                f"{name}_fingerprint": other.fingerprints(),
                f"{name}_prefix": prefix,
                f"{name}_suffix": suffix,
                f"{name}_likeness": np.where(max_lengths > 0, similarity, 1.0),
            }
        return columns

    field_types = {
        "fingerprint": "string",
        "prefix": "long",
        "suffix": "long",
        "likeness": "double",
    }
    fields = [
        f"`{name}_{field}` {dtype}"
        for name in names
        for field, dtype in field_types.items()
    ]
    text_cols = [text, *(others[name] for name in names)]
    inputs = {f"text{i}": sanitize_utf8(column) for i, column in enumerate(text_cols)}
    schema = ", ".join(["n_chars long", "fingerprint string", *fields])
    return add_columns(docs, inputs, compute_fingerprints, schema, _CHUNK_BYTES)


def with_common_extension(
    df: DataFrame,
    text: ColumnOrName,
    start: ColumnOrName,
    other: ColumnOrName,
    other_start: ColumnOrName,
    into: str = "extension",
) -> DataFrame:
    """Add the length of the longest common extension of two texts from zero-based offsets.

    Spans starting at those offsets are equal if and only if they do not exceed this length. Null
    text is treated as empty, and a null or out-of-range offset yields 0.
    """

    def compute_extensions(batch: pa.RecordBatch) -> Columns:
        left = PrefixHashes(batch["text"])
        right = PrefixHashes(batch["other"])
        starts = (
            np.where(offsets < 0, hashes.lengths, np.minimum(offsets, hashes.lengths))
            for hashes, offsets in zip(
                (left, right), map(np.asarray, batch.columns[2:])
            )
        )
        return {into: left.common_extension(right, *starts)}

    inputs = {
        "text": sanitize_utf8(text),
        "other": sanitize_utf8(other),
        "start": F.coalesce(as_column(start).cast("long"), F.lit(-1)),
        "other_start": F.coalesce(as_column(other_start).cast("long"), F.lit(-1)),
    }
    return add_columns(df, inputs, compute_extensions, f"`{into}` long", _CHUNK_BYTES)


def _longest_match_lengths(
    spans_match: Callable[[np.ndarray], np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Find each row's longest matching length, up to its limit, by vectorized binary search."""
    low, high = np.zeros_like(limits), limits
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_match = spans_match(mid)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return low


@lru_cache(maxsize=1)
def _power_tables(bits: int) -> list[list[np.ndarray]]:
    """Return the first ``2**bits`` powers of the base and its modular inverse for each prime."""

    def compute_powers(base: int, prime: int) -> np.ndarray:
        table = np.ones(1, np.int64)
        for _ in range(bits):
            table = np.append(table, table * pow(base, len(table), prime) % prime)
        return table

    return [
        [compute_powers(base, prime), compute_powers(pow(base, -1, prime), prime)]
        for prime, base in _HASH_PARAMS
    ]
