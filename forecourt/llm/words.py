"""Whitespace tokenization of a batch of texts into flat arrays."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    hash_slices,
    to_binary,
)


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) <= 4)


class Words:
    """Whitespace-delimited words, indexed consecutively across a batch of texts.

    Text ``t`` spans bytes ``bounds[t]:bounds[t + 1]`` of ``data`` and contains words
    ``offsets[t]:offsets[t + 1]``. Word ``w`` spans bytes ``starts[w]:ends[w]``. A null text has no
    words.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = from_binary(texts)
        self._filled = ~is_blank(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        np.logical_and(self._filled[:-1], self._filled[1:], out=continues_word[1:-1])
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(self._filled > continues_word[:-1])
        self.ends = np.flatnonzero(self._filled > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words = to_binary(
            self.data[self._filled], lengths_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        """The distinct words, as bytes."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in `distinct`."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across batches."""
        data, offsets = from_binary(self.distinct)
        return hash_slices(data, offsets[:-1], np.diff(offsets))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of every word."""
        return hash_slices(self.data, self.starts, self.ends - self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each sliding window's first word index, and the window count per text.

        Windows never cross text boundaries.
        """
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts
