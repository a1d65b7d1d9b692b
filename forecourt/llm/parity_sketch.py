"""Parity sketches of shingle sets.

Each shingle flips the sketch bit indexed by its hash. A shingle shared by two sets flips the same
bit in both sketches, so their Hamming distance is at most the size of the symmetric difference.

The sketch is used at two widths. At full width it has one bit per 64-bit hash and is split into
blocks; the XOR of a block's shingle hashes is that block's *signature*. Folded to a few bits per
shingle, it is compact enough to compute Hamming distances in bulk.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm import arrays
from forecourt.llm.words import Words

# A set spans at most this many size bands, and a signature encodes its band modulo this number.
BAND_SLOTS = 4

# The maximum set size in each band.
_BAND_UPPER_BOUNDS = 4 ** np.arange(2, 17)

_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width in ``words``, and the minimum Jaccard index in ``percent`` to link texts."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 2 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 2 to 100 percent"
            )

    def allowance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference that meets the threshold for these set sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that can match a set of the given size."""
        return 100 * size // self.percent


@dataclass(frozen=True)
class Signatures:
    """Block signature values, their set indices, and the prunable count per set and band slot."""

    values: np.ndarray
    owners: np.ndarray
    spare: np.ndarray


class ShingleSets:
    """Sorted sets of 64-bit shingle hashes, stored in one flat array."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        self.hashes = hashes
        self.offsets = offsets
        self.sizes = np.diff(offsets)

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets from ASCII-lowercased texts. A text under ``width`` words is one shingle."""
        words = Words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, width)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        offsets = arrays.lengths_to_offsets(counts)
        hashes = np.empty(offsets[-1], np.uint64)
        for shingle_width in np.unique(widths[widths > 0]).tolist():
            rows = np.flatnonzero(widths == shingle_width)
            word_hashes = words.hashes[
                arrays.concat_ranges(words.offsets[rows], words.counts[rows])
            ]
            shingle_starts = arrays.concat_ranges(
                arrays.lengths_to_offsets(words.counts[rows])[:-1], counts[rows]
            )
            output_indices = arrays.concat_ranges(offsets[rows], counts[rows])
            hashes[output_indices] = arrays.rolling_hash(word_hashes, shingle_width)[
                shingle_starts
            ]
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_indices, _ = arrays.find_runs(arrays.parent_indices(counts), hashes)
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @classmethod
    def of_binary(cls, column: pa.Array | pa.ChunkedArray) -> "ShingleSets":
        """Deserialize sets written by `to_binary`."""
        data, offsets = arrays.from_binary(column)
        return cls(data.copy().view(np.uint64), offsets // 8)

    def to_binary(self) -> pa.Array:
        """Serialize each set to one binary value."""
        return arrays.to_binary(self.hashes, self.offsets)

    def difference(self, index: int, other_index: int) -> int:
        """Return the size of the symmetric difference of the sets at the two indices."""
        left, right = (
            self.hashes[self.offsets[i] : self.offsets[i + 1]]
            for i in (index, other_index)
        )
        return len(np.setxor1d(left, right, assume_unique=True))

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``index`` with each set in ``other_indices``."""
        query_hashes = self.hashes[self.offsets[index] : self.offsets[index + 1]]
        sizes = self.sizes[other_indices]
        hits, _ = arrays.search_sorted_keys(
            query_hashes,
            self.hashes[arrays.concat_ranges(self.offsets[other_indices], sizes)],
        )
        return np.diff(np.searchsorted(hits, arrays.lengths_to_offsets(sizes)))

    def folded(self) -> np.ndarray:
        """Return the sketches XOR-folded to a common width, as one row of 64-bit words per set."""
        width = -(-_BITS_PER_SHINGLE * int(self.sizes.max(initial=1)) // 64)
        word_indices = (self.hashes >> np.uint64(6)).astype(np.int64) % width
        sketches = np.zeros(len(self.sizes) * width, np.uint64)
        bits = np.uint64(1) << (self.hashes & np.uint64(63))
        np.bitwise_xor.at(
            sketches, arrays.parent_indices(self.sizes) * width + word_indices, bits
        )
        return sketches.reshape(-1, width)

    def signatures(self, similarity: SimilarityConfig) -> Signatures:
        """Compute each set's signatures for its size band and any that could hold a larger match.

        Two sets with a symmetric difference of ``d`` differ in at most ``d`` blocks. By the
        pigeonhole principle they match in at least one of any ``d + 1`` blocks, so the rest can be
        pruned. Empty blocks also match between unrelated sets, so they are used only as padding to
        reach ``d + 1``.
        """
        min_bands = np.searchsorted(_BAND_UPPER_BOUNDS, self.sizes)
        max_match_sizes = similarity.largest_partner(self.sizes)
        max_bands = np.where(
            self.sizes > 0, np.searchsorted(_BAND_UPPER_BOUNDS, max_match_sizes), -1
        )
        values = [np.zeros(0, np.uint64)]
        set_indices = [np.zeros(0, np.int64)]
        n_prunable = np.zeros((len(self.sizes), BAND_SLOTS), np.int32)
        for band in range(max_bands.max(initial=-1) + 1):
            rows = np.flatnonzero((min_bands <= band) & (band <= max_bands))
            upper_bound = _BAND_UPPER_BOUNDS[band]
            n_required = (
                similarity.allowance(
                    self.sizes[rows], np.minimum(max_match_sizes[rows], upper_bound)
                )
                + 1
            )
            n_blocks = 7 * similarity.allowance(upper_bound, upper_bound) // 4 + 32
            parities, row_indices = self._block_parities(rows, n_blocks, n_required)
            slot = band % BAND_SLOTS
            band_hashes = arrays.mix64(parities + np.uint64(band)) * np.uint64(
                BAND_SLOTS
            )
            values.append(band_hashes + np.uint64(slot))
            set_indices.append(rows[row_indices])
            n_prunable[rows, slot] = (
                np.bincount(row_indices, minlength=len(rows)) - n_required
            )
        return Signatures(
            np.concatenate(values), np.concatenate(set_indices), n_prunable
        )

    def _block_parities(
        self, rows: np.ndarray, n_blocks: int, n_required: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = self.hashes[arrays.concat_ranges(self.offsets[rows], self.sizes[rows])]
        row_indices = arrays.parent_indices(self.sizes[rows])
        block_ids = (hashes >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)
        starts, _ = arrays.find_runs(row_indices, block_ids)
        row_indices = row_indices[starts]
        block_ids = block_ids[starts]
        parities = [np.bitwise_xor.reduceat(hashes, starts)]
        parity_row_indices = [row_indices]
        n_missing = n_required - np.bincount(row_indices, minlength=len(rows))
        for row_index in np.flatnonzero(n_missing > 0):
            empty_blocks = np.setdiff1d(
                np.arange(n_blocks, dtype=np.uint64),
                block_ids[row_indices == row_index],
            )
            parities.append(arrays.mix64(empty_blocks[: n_missing[row_index]]))
            parity_row_indices.append(np.full(n_missing[row_index], row_index))
        return np.concatenate(parities), np.concatenate(parity_row_indices)
