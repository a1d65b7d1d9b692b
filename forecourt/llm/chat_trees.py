"""Format conversations as prefix trees to deduplicate shared leading turns for training.

Sorting conversations by their turns yields the depth-first order of their prefix tree. Each task
scans its partition and adds only the turns after the prefix shared with the previous conversation.
Position ids and attention intervals make each path equivalent to a standalone sequence. The data is
range-partitioned and tree size is capped, so a very common prefix is spread across many tasks.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm import arrays, chat_template
from forecourt.llm.batches import Columns, rows_to_column_batches, map_chunks
from forecourt.llm.columns import text_or_empty, get_column_type
from forecourt.llm.steps import materialize
from forecourt.llm.tokenizing import BYTE_BPE, TextEncoder, VocabularyFile
from forecourt.operators.joins import skew_join
from forecourt.operators.ranking import number_rows

_CONVERSATIONS_PER_TREE = 4096


class _Turn(NamedTuple):
    content: tuple[str, str]
    ids: np.ndarray
    loss_mask: np.ndarray


@dataclass
class _Node:
    turn: _Turn
    number: int = 0
    parent: int | None = None
    start: int = 0
    position: int = 0
    ancestors: Sequence[tuple[int, int]] = ()
    n_conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.turn.ids)

    def child(self, turn: _Turn, after: "_Node") -> "_Node":
        """Create a child node whose tokens follow those of ``after`` in the flattened tree."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            ancestors = [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        else:
            ancestors = [*self.ancestors, (self.start, self.end)]
        position = self.position + len(self.turn.ids)
        return _Node(
            turn, after.number + 1, self.number, after.end, position, ancestors
        )


def format_chat_trees(
    messages: DataFrame,
    max_tokens: int = 8192,
    max_turns: int = 4096,
    loss_roles: Iterable[str] = ("assistant",),
    learn_turn_end: bool = True,
    tokenizer: str = BYTE_BPE,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Convert message rows to one row per prefix tree of conversations sharing a first turn.

    Each row has a ``tree_id`` and per-token ``input_ids``, ``position_ids`` and ``loss_mask``. The
    mask selects the text of ``loss_roles`` turns, plus their end markers if ``learn_turn_end`` is
    set. Each entry in ``turns`` spans tokens ``start:end``, which attend to earlier tokens in the
    turn and to the ``ancestors`` intervals. Weight its loss by ``n_conversations`` to match
    training on separate rows. ``conversations`` records each conversation's ``last_turn``.

    Trees are capped at ``max_tokens`` unless a single conversation is longer. Nothing is truncated:
    a conversation exceeding ``max_turns`` continues in a new ``part``, which is a separate path.

    Messages are ordered by ``turn`` (nulls last), then role and text. Duplicates are preserved.
    A null role or text is treated as empty, and rows with a null id form a single conversation.
    All other columns are ignored.
    """
    vocabulary, loss_roles = VocabularyFile(messages.sparkSession, tokenizer), set(
        loss_roles
    )
    message = F.struct(
        F.isnull(turn).alias("unnumbered"),
        F.col(turn).alias("turn"),
        text_or_empty(role).alias("role"),
        text_or_empty(text).alias("text"),
    )
    keyed_df = messages.select(F.struct(F.col(conv_id).alias("id")), message).toDF(
        "key", "message"
    )
    conversations = (
        _assign_parts(keyed_df, max_turns)
        .groupBy(F.col("key.id").alias("id"), "part")
        .agg(F.sort_array(F.collect_list("message")).alias("turns"))
        .withColumn(
            "path", F.transform("turns", lambda msg: F.xxhash64(msg.role, msg.text))
        )
        .repartitionByRange("path", "id", "part")
        .sortWithinPartitions("path", "id", "part")
        .select("id", "part", "turns.role", "turns.text")
    )

    def build_partition_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenized = _tokenize(batches, vocabulary, loss_roles, learn_turn_end)
        trees = enumerate(
            _build_trees(tokenized, max_tokens), TaskContext.get().partitionId() << 33
        )
        rows = (tree.row(tree_id) for tree_id, tree in trees)
        return rows_to_column_batches(rows, lambda row: 9 * len(row["input_ids"]))

    schema = f"""
        tree_id long, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
        turns array<struct<
            start: int, end: int, parent: int, n_conversations: int,
            ancestors: array<struct<start: int, end: int>>
        >>,
        conversations array<struct<
            conv_id: {get_column_type(messages, conv_id)}, part: long, last_turn: int
        >>"""
    return map_chunks(conversations, build_partition_trees, schema)


def read_conversations(trees: DataFrame, tokenizer: str = BYTE_BPE) -> DataFrame:
    """Reconstruct each conversation part by decoding the tokens its last turn attends to.

    Returns ``conv_id``, ``part``, the ``formatted`` text, its ``turns`` as role and text, and
    ``loss_text``: the text selected by the loss mask, unescaped and without end markers.
    """
    vocabulary = VocabularyFile(trees.sparkSession, tokenizer)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            conversation
            for batch in batches
            for tree in batch.to_struct_array()
            for conversation in _decode_tree_paths(
                tree, vocabulary.load(_load_chat_tokenizer)
            )
        )
        return rows_to_column_batches(rows, lambda row: 3 * len(row["formatted"]))

    schema = f"""
        conv_id {get_column_type(trees, F.get("conversations", 0).conv_id)}, part long, formatted string,
        turns array<struct<role: string, text: string>>, loss_text string"""
    projected_df = trees.select("input_ids", "loss_mask", "turns", "conversations")
    return map_chunks(projected_df, decode_partition, schema)


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Compute per-conversation audit counts and digests from the output of `read_conversations`.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` hashes the text selected by the loss mask. Hashing is sequential, so parts are
    streamed in order.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            _digest(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        return rows_to_column_batches(digests, len)

    projected_df = parts.withColumn("formatted", F.length("formatted"))
    schema = f"""
        conv_id {get_column_type(parts, "conv_id")}, n_turns long, turns_sha256 string,
        loss_chars long, loss_sha256 string, formatted_chars long"""
    sorted_df = projected_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_chunks(sorted_df, digest_partition, schema)


def _digest(conv_id: object, parts: Iterable[dict]) -> dict:
    counts = Counter()
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns_hash.update(
            "".join(map("{role}\n{text}\n".format_map, part["turns"])).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        counts["n_turns"] += len(part["turns"])
        counts["loss_chars"] += len(part["loss_text"])
        counts["formatted_chars"] += part["formatted"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}


def _assign_parts(messages: DataFrame, max_turns: int) -> DataFrame:
    """Assign each message a ``part``, using distributed row numbering for long conversations."""
    oversized_df = materialize(
        messages.groupBy("key").count().filter(F.col("count") > max_turns)
    )
    if oversized_df.isEmpty():
        return messages.withColumn("part", F.lit(0))
    counted_df = skew_join(messages, oversized_df, ["key"], "left")
    numbered_df = number_rows(
        counted_df.dropna(subset="count"), ["key", "message"], "number"
    )
    offsets_df = materialize(
        numbered_df.groupBy("key").agg(F.min("number").alias("first"))
    )
    part = F.floor((F.col("number") - F.col("first")) / max_turns)
    split_df = skew_join(numbered_df, offsets_df, ["key"]).select(
        "key", "message", part.alias("part")
    )
    return split_df.union(
        counted_df.filter(F.isnull("count")).select("key", "message", F.lit(0))
    )


class _Tree:
    """A prefix tree built in depth-first order. ``path`` holds the latest conversation's nodes."""

    def __init__(self):
        self.nodes: list[_Node] = []
        self.path: list[_Node] = []
        self.conversations: list[tuple] = []

    def shared(self, turns: list[_Turn]) -> int:
        matches = [
            node.turn.content == turn.content for node, turn in zip(self.path, turns)
        ]
        return [*matches, False].index(False)

    def takes(self, turns: list[_Turn], max_tokens: int) -> bool:
        prefix_length = self.shared(turns)
        if not prefix_length or len(self.conversations) >= _CONVERSATIONS_PER_TREE:
            return False
        n_new_tokens = sum(len(turn.ids) for turn in turns[prefix_length:])
        return not n_new_tokens or self.nodes[-1].end + n_new_tokens <= max_tokens

    def add(self, conv_key: tuple, turns: list[_Turn]) -> None:
        del self.path[self.shared(turns) :]
        for turn in turns[len(self.path) :]:
            node = (
                self.path[-1].child(turn, after=self.nodes[-1])
                if self.path
                else _Node(turn)
            )
            self.nodes.append(node)
            self.path.append(node)
        for node in self.path:
            node.n_conversations += 1
        self.conversations.append((*conv_key, self.path[-1].number))

    def row(self, tree_id: int) -> dict:
        position_ranges = np.array(
            [(node.position, len(node.turn.ids)) for node in self.nodes]
        )
        return {
            "tree_id": tree_id,
            "input_ids": np.concatenate([node.turn.ids for node in self.nodes]).astype(
                np.int32
            ),
            "position_ids": arrays.concat_ranges(*position_ranges.T).astype(np.int32),
            "loss_mask": np.concatenate([node.turn.loss_mask for node in self.nodes]),
            "turns": [
                (
                    node.start,
                    node.end,
                    node.parent,
                    node.n_conversations,
                    node.ancestors,
                )
                for node in self.nodes
            ],
            "conversations": self.conversations,
        }


def _build_trees(
    conversations: Iterable[tuple[tuple, list[_Turn]]], max_tokens: int
) -> Iterator[_Tree]:
    tree = _Tree()
    for conv_key, turns in conversations:
        if tree.nodes and not tree.takes(turns, max_tokens):
            yield tree
            tree = _Tree()
        tree.add(conv_key, turns)
    if tree.nodes:
        yield tree


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    vocabulary: VocabularyFile,
    loss_roles: set[str],
    learn_turn_end: bool,
) -> Iterator[tuple[tuple, list[_Turn]]]:
    """Tokenize headers, bodies and footers separately so no token crosses a loss mask boundary."""
    for batch in batches:
        contents = list(
            zip(*(batch[name].flatten().to_pylist() for name in ("role", "text")))
        )
        parts = [
            part
            for content in contents
            for part in chat_template.format_turn_parts(*content)
        ]
        ids, offsets = vocabulary.load(_load_chat_encoder).encode(
            pa.array(parts, pa.large_string())
        )
        is_loss_role = np.array([role in loss_roles for role, _ in contents])
        body_starts = offsets[1::3][is_loss_role]
        footer_starts = offsets[2::3][is_loss_role]
        mask = arrays.interval_mask(
            body_starts, footer_starts + learn_turn_end, len(ids)
        )
        turn_bounds = offsets[3:-1:3]
        turns = map(
            _Turn, contents, np.split(ids, turn_bounds), np.split(mask, turn_bounds)
        )
        conv_keys = zip(batch["id"].to_pylist(), batch["part"].to_pylist())
        for conv_key, roles in zip(conv_keys, batch["role"]):
            yield conv_key, [next(turns) for _ in range(len(roles))]


def _decode_tree_paths(tree: pa.StructScalar, tokenizer: Tokenizer) -> Iterator[dict]:
    ids, mask = (np.asarray(tree[name].values) for name in ("input_ids", "loss_mask"))

    def decode(indices: np.ndarray) -> str:
        return tokenizer.decode(ids[indices].tolist(), skip_special_tokens=False)

    for conversation in tree["conversations"].as_py():
        last_turn = tree["turns"][conversation["last_turn"]].as_py()
        spans = [*last_turn["ancestors"], last_turn]
        path = np.concatenate([np.arange(span["start"], span["end"]) for span in spans])
        loss_texts = (
            decode(path[start : start + length]).removesuffix(chat_template.TURN_END)
            for start, length in zip(*arrays.find_runs(mask[path]))
            if mask[path[start]]
        )
        formatted = decode(path)
        yield {
            "conv_id": conversation["conv_id"],
            "part": conversation["part"],
            "formatted": formatted,
            "turns": chat_template.parse(formatted),
            "loss_text": "".join(map(chat_template.unescape, loss_texts)),
        }


def _load_chat_tokenizer(content: bytes) -> Tokenizer:
    """Load the tokenizer and add both turn markers as special tokens with the next free ids."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.add_special_tokens([chat_template.TURN_START, chat_template.TURN_END])
    return tokenizer


def _load_chat_encoder(content: bytes) -> TextEncoder:
    return TextEncoder(_load_chat_tokenizer(content).to_str().encode())
