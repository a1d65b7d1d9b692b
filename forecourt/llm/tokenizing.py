"""Corpus tokenisation with public vocabularies, caching each distinct word's ids per worker."""

import hashlib
import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forecourt.llm import arrays
from forecourt.llm.words import is_blank

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

ID_TYPE = np.dtype("<u4")

# A flat array of token ids for several texts, and the offset at which each text's ids start.
TokenIds = tuple[np.ndarray, np.ndarray]
Loaded = TypeVar("Loaded")

_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 48
_WORKER_CACHE_SIZE = 2
_PARTS_PER_CALL = 512

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PUNCTUATION = b".,;:!?*#$%&)"

_worker_cache: dict[tuple, object] = {}


class VocabularyFile:
    """A tokenizer file of a few megabytes, read once and broadcast to the executors.

    A bare file name is resolved against the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str):
        is_bare_name = os.path.basename(path) == str(path)
        content = Path(
            os.environ.get("TOKENIZER_DIR", "") if is_bare_name else "", path
        ).read_bytes()
        self._digest = hashlib.sha256(content).digest()
        self._content = spark.sparkContext.broadcast(content)

    def load(self, factory: Callable[[bytes], Loaded]) -> Loaded:
        """Apply ``factory`` to the file contents, caching the result per worker across tasks."""
        key = (self._digest, factory)
        _worker_cache[key] = (
            _worker_cache.pop(key)
            if key in _worker_cache
            else factory(self._content.value)
        )
        for stale_key in list(_worker_cache)[:-_WORKER_CACHE_SIZE]:
            del _worker_cache[stale_key]
        return _worker_cache[key]


class WordCache:
    """A bounded cache of token ids by word that calls ``encode`` on cache misses.

    Words and ids are stored in flat arrays in insertion order and looked up by sorted hash.
    """

    def __init__(self, encode: Callable[[list[str]], TokenIds]):
        self._encode = encode
        self._words = self._ids = pa.array([], pa.large_binary())
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)

    def ids(self, dictionary: pa.Array, indices: np.ndarray) -> TokenIds:
        """Return the token ids of the words ``dictionary[indices]``."""
        data, bounds = arrays.from_binary(dictionary)
        hashes = arrays.hash_slices(data, bounds[:-1], np.diff(bounds))
        hits, rows = self._look_up(dictionary, hashes)
        misses = np.delete(np.arange(len(dictionary)), hits)
        texts = arrays.to_objects(dictionary.take(misses).cast(pa.large_string()))
        new_ids = arrays.to_binary(*self._encode(texts.tolist()))
        all_ids = pa.concat_arrays([self._ids.take(rows), new_ids])
        cacheable = np.diff(bounds)[misses] <= _MAX_CACHED_WORD_LENGTH
        self._remember(
            dictionary.take(misses[cacheable]),
            hashes[misses[cacheable]],
            new_ids.filter(cacheable),
        )

        positions = np.empty(len(dictionary), np.int32)
        positions[np.r_[hits, misses]] = np.arange(len(dictionary))
        data, offsets = arrays.from_binary(all_ids.take(positions[indices]))
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _look_up(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the cache hits in ``words`` and their rows in the cache."""
        sort_order = np.argsort(hashes)
        hits, positions = arrays.search_sorted_keys(self._hashes, hashes[sort_order])
        hits = sort_order[hits]
        rows = self._rows[positions]
        is_match = np.asarray(pc.equal(words.take(hits), self._words.take(rows)))
        return hits[is_match], rows[is_match]

    def _remember(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        if len(self._words) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            n_keep = 3 * _REMEMBERED_WORDS // 4
            self._words, self._ids, keep_mask = (
                self._words[:n_keep],
                self._ids[:n_keep],
                self._rows < n_keep,
            )
            self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]
        sort_order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[sort_order])
        self._hashes = np.insert(self._hashes, positions, hashes[sort_order])
        self._rows = np.insert(self._rows, positions, len(self._words) + sort_order)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])


class TextEncoder:
    """A faster encoder with the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split where the standard pre-tokeniser patterns always split: before the whitespace
    character preceding a word, and between a letter and a punctuation mark. The resulting parts
    repeat often, so their ids are cached.
    """

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        _validate_pre_tokenizer(
            json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        )
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        added_bytes = [token.content.encode() for token in added_tokens]
        ambiguous_bytes = {
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token[0] for token in added_bytes),
        }
        self._begins_word = np.array(
            [byte > 32 and byte not in ambiguous_bytes for byte in range(256)]
        )
        self._is_mark = np.isin(
            np.arange(256), list(set(_PUNCTUATION) - set(b"".join(added_bytes)))
        )
        self._cache = WordCache(self.encode_parts)

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token ids of each text. Null text produces no tokens."""
        data, bounds = arrays.from_binary(texts)
        splits = np.zeros(len(data) + 1, bool)
        splits[bounds] = True
        positions = np.flatnonzero(data[1:-1] < ord("A")) + 1
        prev_byte = data[positions - 1]
        curr_byte = data[positions]
        next_byte = data[positions + 1]
        after_letter = (prev_byte | np.uint8(32)) - np.uint8(ord("a")) < 26
        before_word = (
            is_blank(curr_byte) & self._begins_word[next_byte] & ~splits[positions + 1]
        )
        splits[positions[before_word | self._is_mark[curr_byte] & after_letter]] = True
        splits = np.flatnonzero(splits)
        parts = arrays.to_binary(data, splits).dictionary_encode()
        ids, offsets = self._cache.ids(parts.dictionary, parts.indices.to_numpy())
        return ids, offsets[np.searchsorted(splits, bounds)]

    def encode_parts(self, parts: list[str]) -> TokenIds:
        """Encode uncached parts, passing each batch as one sequence to avoid spawning threads."""
        ids = [np.zeros(0, ID_TYPE)]
        part_indices = [np.zeros(0, np.int64)]
        for start in range(0, len(parts), _PARTS_PER_CALL):
            batch = parts[start : start + _PARTS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            part_indices.append(start + np.array(encoding.word_ids, np.int64))
        offsets = np.searchsorted(
            np.concatenate(part_indices), np.arange(len(parts) + 1)
        )
        return np.concatenate(ids), offsets


def flatten_ids(id_lists: list[list[int]]) -> TokenIds:
    """Flatten lists of token ids into a single array with offsets."""
    offsets = arrays.lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE, offsets[-1]), offsets


def _validate_pre_tokenizer(config: dict) -> None:
    *earlier_steps, last_step = config.get("pretokenizers", [config])
    has_split = last_step.get("use_regex") or any(
        step["type"] == "Split" for step in earlier_steps
    )
    if (
        last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or not has_split
    ):
        raise ValueError(
            "The tokenizer must split by a pattern into bytes, with no prefix space"
        )
