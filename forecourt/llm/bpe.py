"""Vectorized byte-pair encoding (BPE) and decoding with NumPy.

The symbols of all words not yet cached on a worker are stored in one flat array. Each pass merges
the lowest-ranked pair in every word, then looks up the ranks of new pairs by binary search over
the sorted pair keys. Encoding uses the ``tokenizers`` library only for normalization and
pre-tokenization, since its Unicode tables define the word boundaries.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from forecourt.functions.columns import ColumnOrName, as_column
from forecourt.llm import arrays
from forecourt.llm.batches import Columns, add_columns
from forecourt.llm.columns import sanitize_utf8
from forecourt.llm.tokenizing import (
    ID_TYPE,
    WORD_BPE,
    TokenIds,
    TextEncoder,
    VocabularyFile,
)

_NO_MERGE = np.iinfo(np.int32).max


def encode_texts(
    docs: DataFrame,
    tokenizer: str = WORD_BPE,
    text: ColumnOrName = "text",
    into: str = "ids",
    decoded_into: str | None = None,
) -> DataFrame:
    """Add a column of token ids, without inserting special tokens, truncating or padding.

    A special token that appears literally in a text is encoded as that token. Null or empty text
    yields an empty array. All rows are preserved, including duplicates, and an existing ``into``
    column is overwritten. Set ``decoded_into`` to also add the output of `decode_ids` without
    starting a second Python worker per task.
    """
    vocabulary = VocabularyFile(docs.sparkSession, tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = vocabulary.load(MergeEncoder).encode(batch["text"])
        id_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids.astype(np.int32)
        )
        decoded = (
            {decoded_into: vocabulary.load(Decoder).decode(id_lists)}
            if decoded_into
            else {}
        )
        return {into: id_lists, **decoded}

    schema = f"`{into}` array<int>" + (
        f", `{decoded_into}` string" if decoded_into else ""
    )
    return add_columns(docs, {"text": sanitize_utf8(text)}, encode_batch, schema)


def decode_ids(
    docs: DataFrame,
    tokenizer: str = WORD_BPE,
    ids: ColumnOrName = "ids",
    into: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each token id array, including special tokens.

    Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string. If the
    tokenizer file defines no decoder, tokens are joined with spaces.
    """
    vocabulary = VocabularyFile(docs.sparkSession, tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {into: vocabulary.load(Decoder).decode(batch["ids"])}

    return add_columns(docs, {"ids": as_column(ids)}, decode_batch, f"`{into}` string")


class MergeTable:
    """Lookup table of BPE merge rules, sorted by pair key."""

    def __init__(self, merges: np.ndarray):
        """``merges`` has one ``(left_id, right_id, merged_id)`` row per rank."""
        left_ids, right_ids, self._results = merges.astype(np.int64).reshape(-1, 3).T
        keys = left_ids << 32 | right_ids
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        # If a merged token is part of a lower-ranked merge, that merge takes priority over the
        # next occurrence of the original pair.
        ranks = np.arange(len(keys))
        min_input_ranks = np.full(merges.max(initial=0) + 1, _NO_MERGE)
        np.minimum.at(min_input_ranks, np.r_[left_ids, right_ids], np.r_[ranks, ranks])
        self._one_at_a_time = min_input_ranks[self._results] < ranks

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain. ``word_ids`` (ascending) maps each symbol to its word."""
        symbols = symbols.astype(np.int64)
        ranks = self._pair_ranks(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            starts, lengths = arrays.find_runs(word_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            active = min_ranks < _NO_MERGE
            finished.append((symbols[~active], word_ids[~active]))
            selected = self._without_overlaps(
                np.flatnonzero(active & (ranks == min_ranks)), ranks, word_ids
            )
            symbols[selected] = self._results[ranks[selected]]
            active[selected + 1] = False
            merged_indices = np.cumsum(active)[selected] - 1
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            stale_indices = np.r_[
                merged_indices[merged_indices > 0] - 1, merged_indices
            ]
            ranks[stale_indices] = self._pair_ranks(symbols, word_ids, stale_indices)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        is_pair = (next_indices > indices) & (
            word_ids[next_indices] == word_ids[indices]
        )
        keys = np.where(is_pair, symbols[indices] << 32 | symbols[next_indices], -1)
        matches, key_indices = arrays.search_sorted_keys(self._keys, keys)
        ranks = np.full(len(indices), _NO_MERGE, np.int32)
        ranks[matches] = self._ranks[key_indices]
        return ranks

    def _without_overlaps(
        self, indices: np.ndarray, ranks: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Resolve overlapping pairs, as in ``aaa``, by keeping every other pair from the left."""
        _, lengths = arrays.find_runs(indices - np.arange(len(indices)))
        indices = indices[arrays.concat_ranges(0, lengths) % 2 == 0]
        is_first = np.diff(word_ids[indices], prepend=-1) > 0
        return indices[is_first | ~self._one_at_a_time[ranks[indices]]]


class MergeEncoder(TextEncoder):
    """A text encoder that applies BPE merges with `MergeTable` instead of ``tokenizers``."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        model = config["model"]
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"Only BPE without {', '.join(unsupported_options)} is supported"
            )
        empty_model_config = config | {"model": model | {"vocab": {}, "merges": []}}
        super().__init__(json.dumps(empty_model_config).encode())

        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64))
        # Bytes map to code points below 512. Row 0 has their in-word ids, row 1 their word-final ids.
        self._symbols = np.array(
            [
                [vocab.get(chr(code) + suffix, -1) for code in range(512)]
                for suffix in ("", word_suffix)
            ]
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def encode_parts(self, parts: list[str]) -> TokenIds:
        """Split the parts into words and special tokens, then apply merges in a single batch."""
        words, part_offsets, special_ids = self._split(parts)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        char_codes = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)
        last_indices = np.cumsum(lengths) - 1
        symbols = self._symbols[0, char_codes]
        symbols[last_indices] = self._symbols[1, char_codes[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        in_vocab = symbols >= 0
        ids, word_ids = self._merges.apply(
            symbols[in_vocab], arrays.parent_indices(lengths)[in_vocab]
        )
        return ids.astype(ID_TYPE), np.searchsorted(word_ids, part_offsets)

    def _split(self, parts: list[str]) -> tuple[list[str], list[int], dict[int, int]]:
        """Return the words, each part's word offset, and special token ids by word index."""
        normalizer = self.tokenizer.normalizer
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = normalizer.normalize_str if normalizer else str
        words, part_offsets, special_ids = [], [0], {}
        for part in parts:
            for segment in self._added_pattern.split(part):
                if segment in self._added:
                    special_ids[len(words)] = self._added[segment]
                    words.append("?")
                else:
                    words.extend([word for word, _ in split(normalize(segment))])
            part_offsets.append(len(words))
        return words, part_offsets, special_ids


class Decoder:
    """Decodes batches of token id lists with a vectorized vocabulary lookup."""

    def __init__(self, content: bytes):
        tokenizer = Tokenizer.from_buffer(content)
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        self._tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 2)]
        )
        self._is_known = np.asarray(self._tokens.is_valid())
        self._decoder = tokenizer.decoder

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = (
            id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(self._tokens) - 1)
        )
        in_vocab = self._is_known[ids]
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = pa.LargeListArray.from_arrays(
            arrays.lengths_to_offsets(in_vocab)[offsets],
            self._tokens.take(ids[in_vocab]),
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())
