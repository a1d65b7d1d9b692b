"""Lossless variable-length encoding of word sequences, with one to three bytes per frequent word.

Each code ends with a terminator byte that no word contains. Out-of-vocabulary words are written as
literals terminated by a space. Two packed strings are therefore equal if and only if their word
sequences are equal, so they can be compared without decoding.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    search_sorted_keys,
    from_binary,
    lengths_to_offsets,
    to_binary,
)
from forecourt.llm.words import Words

# ASCII whitespace other than the space, plus the bytes that never occur in UTF-8.
_TERMINATOR_BYTES = np.array([*range(9, 14), 0xC0, 0xC1, *range(0xF5, 0x100)], np.uint8)
_ENDS_WORD = np.isin(np.arange(256), [*_TERMINATOR_BYTES, 32])
_NON_TERMINATOR_BYTES = np.flatnonzero(~_ENDS_WORD).astype(np.uint8)

MAX_CODES = 1 << 19


class WordCodes:
    """A codebook built from up to `MAX_CODES` words and their hashes, most frequent first."""

    def __init__(self, words: pa.Array, hashes: np.ndarray):
        prefix, terminator = np.divmod(np.arange(len(words)), len(_TERMINATOR_BYTES))
        high, low = np.divmod(prefix, len(_NON_TERMINATOR_BYTES))
        code_bytes = np.stack(
            [
                _NON_TERMINATOR_BYTES[high],
                _NON_TERMINATOR_BYTES[low],
                _TERMINATOR_BYTES[terminator],
            ],
            axis=1,
        )
        byte_mask = np.stack([high > 0, prefix > 0, np.ones(len(words), bool)], axis=1)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._words = words.cast(pa.large_binary()).take(order)
        self._codes = to_binary(
            code_bytes[byte_mask], lengths_to_offsets(byte_mask.sum(axis=1))
        ).take(order)

    def pack(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words and return the packed bytes and each word's byte offset."""
        hits, vocab_indices = search_sorted_keys(self._hashes, words.distinct_hashes)
        is_match = np.asarray(
            pc.equal(words.distinct.take(hits), self._words.take(vocab_indices))
        )
        hits = hits[is_match]
        vocab_indices = vocab_indices[is_match]
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        literals = pc.binary_join_element_wise(words.distinct, empty, space)
        encoding_indices = np.arange(len(literals))
        encoding_indices[hits] = len(literals) + np.arange(len(hits))
        encodings = pa.concat_arrays([literals, self._codes.take(vocab_indices)])
        return from_binary(encodings.take(encoding_indices[words.ids]))


def packed_word_ids(packed: pa.Array) -> np.ndarray:
    """Return a dictionary id for each word in the packed strings. Only equal words share an id."""
    data, _ = from_binary(packed)
    offsets = np.append(0, np.flatnonzero(_ENDS_WORD[data]) + 1)
    return to_binary(data, offsets).dictionary_encode().indices.to_numpy()
