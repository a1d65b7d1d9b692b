"""Near-duplicate detection using a parity-sketch join on word shingles, with no false negatives.

1. Documents with identical shingle sets collapse into one *node*, identified by their smallest id.
2. The sketches in each size band are split into blocks, and similar sets match in at least one
   block (see `parity_sketch`). A single shuffle finds the block signatures shared by multiple sets.
3. Prefix filtering drops as many of each set's most frequent signatures as is safe, so boilerplate
   generates no candidates. Two similar sets both retain their rarest shared signature.
4. For each signature, the most typical node becomes the leader and the rest its followers. A leader
   and its followers form a *star*, and any two similar nodes share at least one star.
5. Followers are compared with their leader, and then with each other only if they are not yet known
   to be connected. A group of near duplicates thus costs about one comparison per member. Hamming
   distance prunes most other pairs, and the rest are verified against the shingle sets.
6. Connected components are computed from the resulting links (pairs of similar nodes).

`join_similar_texts` needs every link, so after step 4 it compares all pairs within each star.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import unique_column_name
from forecourt.llm import arrays
from forecourt.llm.batches import Columns, add_columns, map_groups, map_chunks
from forecourt.llm.columns import sanitize_utf8
from forecourt.llm.components import connected_components
from forecourt.llm.parity_sketch import BAND_SLOTS, ShingleSets, SimilarityConfig
from forecourt.llm.selection import rows_with_keys
from forecourt.llm.steps import Store, materialize, temporary_steps
from forecourt.operators.joins import skew_join
from forecourt.session import shuffle_partitions

_SHINGLES_PER_BUCKET = 1 << 20

# A signature shared by at least this many sets in one batch is a hot key. Its sets go to a salted
# group to avoid skew, and a placeholder set represents them in the unsalted bucket.
_LOCAL_FREQUENCY_THRESHOLD = 3
_PLACEHOLDER_ID = 0

# Stars are compared in blocks of about this many shingles, counting an overhead of 512 per node.
_BLOCK_WEIGHT = 1 << 19
_NODE_WEIGHT = 512

_DIGEST_COLUMNS = ("set_id", "set_check")
_TILE_KEYS = ("leader", "low", "high")


class SimilarityJoinResult(NamedTuple):
    """All links in a corpus, with identical shingle sets collapsed to avoid redundant pairs."""

    members: DataFrame
    links: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles`` and ``component_id`` (its group's smallest id).

    A text shorter than the shingle width yields one shingle. A null or blank text yields none and
    has no links. Shingles are compared by 64-bit hashes. Rows that share an id are treated as one
    document with several texts; a row with a null id has no links and a null component.
    No other column is read.
    """
    with temporary_steps() as store:
        profiles, nodes, stars, sets = _generate_candidates(
            _select_texts(docs, doc_id, text), similarity, store
        )
        components = connected_components(
            _find_spanning_links(stars, sets, similarity, store), store
        )

        groups = store(
            nodes.join(components, "node", "left")
            .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
            .select(
                *_DIGEST_COLUMNS, F.coalesce("component", "node").alias("component")
            )
        )
        members = skew_join(profiles.drop("spare"), groups, _DIGEST_COLUMNS, "left")
        component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
        result = members.select("id", "size", component)
        return materialize(result.toDF(doc_id, "n_shingles", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    If several rows share that id, the one with the lexicographically greatest text is kept. All
    rows with a null id are kept, and all columns are preserved.
    """
    groups = find_near_duplicate_groups(docs, similarity, doc_id, text)
    duplicate_ids = groups.filter(F.col(doc_id) != F.col("component_id")).select(doc_id)
    has_id = F.col(doc_id).isNotNull()
    row_number_col = unique_column_name(docs, "_place")
    retained_docs = docs.filter(has_id).join(duplicate_ids, doc_id, "left_anti")
    row_number = F.row_number().over(Window.partitionBy(doc_id).orderBy(F.desc(text)))
    deduplicated = (
        retained_docs.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return docs.filter(~has_id).unionByName(deduplicated)


def join_similar_texts(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> SimilarityJoinResult:
    """Return all links between distinct shingle sets, and map each document to its set.

    Each set is represented by its smallest document id. ``links`` has one row per linked pair of
    representatives: ``left_id``, the greater ``right_id``, their ``n_shared`` shingles and their
    ``jaccard`` index. ``members`` has one row per document: its id, ``n_shingles``,
    ``representative_id`` and ``n_links``, the number of other documents it links to, including
    exact duplicates. The link count grows quadratically with the number of near duplicates, so
    prefer `find_near_duplicate_groups` when only the groups are needed.

    A null or blank text is its own representative and has no links. Rows with a null id are
    dropped, and a duplicate id uses its lexicographically greatest text. No other column is read.
    """
    with temporary_steps() as store:
        texts = _deduplicate_by_id(_select_texts(docs, doc_id, text), store)
        profiles, nodes, stars, sets = _generate_candidates(texts, similarity, store)
        find_links = partial(_find_all_links_in_tile, similarity=similarity)
        schema = "left_id long, right_id long, n_shared long, jaccard double"
        pairs = map_groups(
            _assign_tiles(_assign_singleton_sides(stars), sets, store),
            _TILE_KEYS,
            find_links,
            schema,
        )
        links = materialize(pairs.distinct())

        link_counts = store(_count_links(nodes, links, store))
        members = skew_join(
            profiles.drop("spare"), link_counts, _DIGEST_COLUMNS, "left"
        ).select(
            F.col("id").alias(doc_id),
            F.col("size").alias("n_shingles"),
            F.coalesce("node", "id").alias("representative_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return SimilarityJoinResult(materialize(members), links)


def _select_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(
        F.col(doc_id).cast("long").alias("id"), sanitize_utf8(text).alias("text")
    )


def _deduplicate_by_id(texts: DataFrame, store: Store) -> DataFrame:
    """Keep the greatest text per non-null id. Texts are shuffled only if duplicate ids exist."""
    texts_with_id = texts.filter(F.col("id").isNotNull())
    if texts_with_id.groupBy("id").count().filter(F.col("count") > 1).isEmpty():
        return texts_with_id
    return store(texts_with_id.groupBy("id").agg(F.max("text").alias("text")))


def _generate_candidates(
    texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> tuple[DataFrame, ...]:
    """Materialize and return the profiles, nodes, stars and star members' shingle sets."""
    texts_with_id = texts.filter(F.col("id").isNotNull())
    profiles = store(_profile_shingle_sets(texts, similarity))
    nodes = store(
        profiles.filter(F.col("id").isNotNull() & (F.col("size") > 0))
        .groupBy(*_DIGEST_COLUMNS, "size", "spare")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    shared_signatures = store(
        _find_shared_signatures(texts_with_id, profiles, similarity)
    )
    stars = store(_build_stars(shared_signatures, nodes, store))
    return (
        profiles,
        nodes,
        stars,
        _build_shingle_sets(texts_with_id, stars, similarity, store),
    )


def _profile_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's set size, 128-bit digest and number of prunable signatures per band."""

    def profile_batches(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in pieces:
            sets = ShingleSets.of_texts(batch["text"], similarity.words)
            yield {
                "id": batch["id"],
                "size": sets.sizes,
                **dict(zip(_DIGEST_COLUMNS, _compute_set_digests(sets))),
                "spare": sets.signatures(similarity).spare.tolist(),
            }

    schema = "id long, size long, set_id long, set_check long, spare array<int>"
    return map_chunks(texts, profile_batches, schema)


def _compute_set_digests(sets: ShingleSets) -> np.ndarray:
    digests = b"".join(map(xxhash.xxh3_128_digest, arrays.to_objects(sets.to_binary())))
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()


def _find_shared_signatures(
    texts: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(signature, set_id, count)`` for signatures shared by at least two distinct sets.

    ``count`` is the number of those sets, or null if salting spread them across groups. Nearly all
    signatures are unique, so they are shuffled as packed arrays rather than as rows. They are
    truncated to their bucket plus 32 bits; a hash collision only adds a candidate.
    """
    total_shingles = profiles.agg(F.sum("size")).first()[0] or 0
    buckets = max(
        shuffle_partitions(texts.sparkSession), total_shingles // _SHINGLES_PER_BUCKET
    )
    # Salting depends on the other rows in the batch, so sort to keep task retries deterministic.
    bucketed = map_chunks(
        texts.select("text").sortWithinPartitions("text"),
        partial(_bucket_signatures, similarity=similarity, buckets=buckets),
        "bucket long, salt int, signatures binary, set_ids binary",
    )
    schema = "signature long, set_id long, count long"
    return map_groups(bucketed, ["bucket", "salt"], _filter_shared_signatures, schema)


def _bucket_signatures(
    pieces: Iterator[pa.RecordBatch], similarity: SimilarityConfig, buckets: int
) -> Iterator[Columns]:
    """Pack signatures by bucket, routing the sets of frequent signatures to a salted group."""
    partition_salt = 1 + TaskContext.get().partitionId()
    for batch in pieces:
        sets = ShingleSets.of_texts(batch["text"], similarity.words)
        sets = ShingleSets.of_binary(sets.to_binary().unique())
        signatures = sets.signatures(similarity)
        order = np.argsort(signatures.values)
        values = signatures.values[order]
        set_ids = _compute_set_digests(sets)[0][signatures.owners[order]]
        _, counts = arrays.find_runs(values)
        is_frequent = np.repeat(counts >= _LOCAL_FREQUENCY_THRESHOLD, counts)
        bucket_ids = (
            (values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        ).view(np.int64)
        for salt, mask, output_set_ids in [
            (
                0,
                ~is_frequent | (arrays.concat_ranges(0, counts) == 0),
                np.where(is_frequent, _PLACEHOLDER_ID, set_ids),
            ),
            (partition_salt, is_frequent, set_ids),
        ]:
            starts, lengths = arrays.find_runs(bucket_ids[mask])
            offsets = arrays.lengths_to_offsets(lengths)
            yield {
                "bucket": bucket_ids[mask][starts],
                "salt": np.full(len(starts), salt),
                "signatures": arrays.to_binary(values[mask].astype(np.uint32), offsets),
                "set_ids": arrays.to_binary(output_set_ids[mask], offsets),
            }


def _filter_shared_signatures(bucket: pa.Table) -> Columns:
    values = arrays.from_binary(bucket["signatures"])[0].view(np.uint32)
    set_ids = arrays.from_binary(bucket["set_ids"])[0].view(np.int64)
    is_duplicate = arrays.duplicate_mask(values)
    values = values[is_duplicate]
    set_ids = set_ids[is_duplicate]
    order = np.lexsort([set_ids, values])
    distinct_indices = order[arrays.find_runs(values[order], set_ids[order])[0]]
    shared_indices = distinct_indices[arrays.duplicate_mask(values[distinct_indices])]
    values = values[shared_indices]
    set_ids = set_ids[shared_indices]
    (_, counts), is_real_set = arrays.find_runs(values), set_ids != _PLACEHOLDER_ID
    is_partial = np.isin(values, values[~is_real_set]) | (bucket["salt"][0].as_py() > 0)
    return {
        "signature": values[is_real_set].astype(np.int64)
        + (bucket["bucket"][0].as_py() << 32),
        "set_id": set_ids[is_real_set],
        "count": pa.array(
            np.repeat(counts, counts)[is_real_set], mask=is_partial[is_real_set]
        ),
    }


def _build_stars(
    shared_signatures: DataFrame, nodes: DataFrame, store: Store
) -> DataFrame:
    """Return ``(leader, node, size)`` for every member of every star, including the leaders."""
    frequent = shared_signatures.filter(F.isnull("count")).drop("count")
    frequent_with_counts = skew_join(
        frequent, store(frequent.groupBy("signature").count()), ["signature"]
    )
    sort_key = F.struct("count", "signature")
    prefix_length = F.size("ranked") - F.col("spare")[F.col("slot")]
    probes = store(
        frequent_with_counts.unionByName(shared_signatures.filter(F.isnotnull("count")))
        .repartition("set_id")
        .groupBy("set_id", (F.col("signature") % BAND_SLOTS).cast("int").alias("slot"))
        .agg(F.sort_array(F.collect_set(sort_key)).alias("ranked"))
        .join(nodes, "set_id")
        .filter(prefix_length > 0)
        .select(
            "node",
            "size",
            (prefix_length / F.col("size")).cast("float").alias("typicality"),
            F.explode(F.slice("ranked.signature", 1, prefix_length)).alias("signature"),
        )
    )
    leader = F.max_by("node", F.struct("typicality", "node")).alias("leader")
    leaders = probes.groupBy("signature").agg(leader, F.count("*").alias("count"))
    leaders = store(leaders.filter(F.col("count") > 1).drop("count"))
    members = skew_join(probes.drop("typicality"), leaders, ["signature"])
    return members.select("leader", "node", "size").distinct()


def _build_shingle_sets(
    texts: DataFrame, stars: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Materialize and return ``(node, shingles)`` for all star members."""

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        return {
            "shingles": ShingleSets.of_texts(
                batch["text"], similarity.words
            ).to_binary()
        }

    with rows_with_keys(
        texts.toDF("node", "text"), stars, "node", store
    ) as member_texts:
        sets = add_columns(
            member_texts.distinct(),
            {"text": F.col("text")},
            compute_shingles,
            "shingles binary",
        )
        return store(sets.drop("text"))


def _find_spanning_links(
    stars: DataFrame, sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Find enough ``(left, right)`` links within the stars to preserve all connected components."""
    leader, node = F.col("leader"), F.col("node")
    sides = stars.withColumns({"side": (node == leader).cast("long"), "label": node})
    leader_links = store(_compare_star_members(sides, sets, similarity, store))

    follower = F.when(F.col("left") == leader, F.col("right")).otherwise(F.col("left"))
    linked_leaders = leader_links.groupBy(follower.alias("node")).agg(
        F.collect_set(leader).alias("linked")
    )
    label = F.when(F.array_contains("linked", leader), leader).otherwise(
        F.coalesce(F.array_min("linked"), node)
    )
    followers = stars.filter(node != leader).join(linked_leaders, "node", "left")
    sides = store(followers.withColumns({"side": label, "label": label}).drop("linked"))
    return leader_links.unionByName(
        _compare_star_members(sides, sets, similarity, store)
    )


def _compare_star_members(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Link similar star members with different labels, skipping pairs within the largest side."""
    find_links = partial(_find_spanning_links_in_tile, similarity=similarity)
    schema = "leader long, left long, right long"
    return map_groups(
        _assign_tiles(members, sets, store), _TILE_KEYS, find_links, schema
    )


def _assign_singleton_sides(stars: DataFrame) -> DataFrame:
    """Assign each member its own side, so that every pair in a star shares a tile."""
    return stars.withColumns({"side": F.col("node"), "label": F.col("node")})


def _assign_tiles(members: DataFrame, sets: DataFrame, store: Store) -> DataFrame:
    """Join star members to their shingles and replicate them to each tile they are compared in.

    Members outside a star's largest side (by member count) are *active*. A large star is split into
    blocks, active ones first, and a *tile* pairs an active block with any block.
    """
    weight = F.sum(F.col("size") + _NODE_WEIGHT).alias("weight")
    side_stats = members.groupBy("leader", "side").agg(
        F.count("*").alias("count"), weight
    )
    star_stats = side_stats.groupBy("leader").agg(
        F.max(F.struct("count", "side", "weight")).alias("main"),
        F.sum("weight").alias("weight"),
    )
    layouts = star_stats.select(
        "leader",
        F.col("main.side").alias("main_side"),
        F.ceil((F.col("weight") - F.col("main.weight")) / _BLOCK_WEIGHT).alias(
            "active"
        ),
        F.ceil(F.col("main.weight") / _BLOCK_WEIGHT).alias("passive"),
    )
    members_with_layout = skew_join(
        members, store(layouts.filter(F.col("active") > 0)), ["leader"]
    )

    is_active = F.col("side") != F.col("main_side")
    n_active_blocks = F.col("active")
    node_hash = F.hash("node")
    block = F.when(is_active, F.pmod(node_hash, n_active_blocks)).otherwise(
        n_active_blocks + F.pmod(node_hash, "passive")
    )
    n_tiles = F.when(is_active, n_active_blocks + F.col("passive")).otherwise(
        n_active_blocks
    )
    return (
        members_with_layout.join(sets, "node")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("leader", "low", "high", "block", "node", "label", "shingles")
    )


def _find_spanning_links_in_tile(
    tile: pa.Table, similarity: SimilarityConfig
) -> Columns:
    """Verify pairs that pass the sketch filter, nearest first, skipping already connected pairs."""
    sets = ShingleSets.of_binary(tile["shingles"])
    sketches = sets.folded()
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    is_pending = blocks == tile["high"][0].as_py()
    left_ids, right_ids = [], []
    for index in np.flatnonzero(blocks == tile["low"][0].as_py()):
        is_pending[index] = False
        max_distances = similarity.allowance(sets.sizes[index], sets.sizes)
        candidates = _find_hamming_neighbors(
            sketches,
            index,
            np.flatnonzero(is_pending & (labels != labels[index])),
            max_distances,
        )
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if sets.difference(index, candidate) <= max_distances[candidate]:
                left_ids.append(nodes[index])
                right_ids.append(nodes[candidate])
                labels[labels == labels[candidate]] = labels[index]
                candidates = candidates[labels[candidates] != labels[index]]
    return {
        "leader": [tile["leader"][0].as_py()] * len(left_ids),
        "left": left_ids,
        "right": right_ids,
    }


def _find_all_links_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> Columns:
    """Verify every pair that passes the sketch filter."""
    sets = ShingleSets.of_binary(tile["shingles"])
    sketches = sets.folded()
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    is_pending = blocks == tile["high"][0].as_py()
    links = [np.zeros((4, 0), np.int64)]
    for index in np.flatnonzero(blocks == tile["low"][0].as_py()):
        is_pending[index] = False
        max_distances = similarity.allowance(sets.sizes[index], sets.sizes)
        candidates = _find_hamming_neighbors(
            sketches, index, np.flatnonzero(is_pending), max_distances
        )
        n_shared = sets.overlaps(index, candidates)
        n_union = sets.sizes[index] + sets.sizes[candidates] - n_shared
        endpoints = np.minimum(nodes[index], nodes[candidates]), np.maximum(
            nodes[index], nodes[candidates]
        )
        links.append(
            np.stack([*endpoints, n_shared, n_union])[
                :, n_union - n_shared <= max_distances[candidates]
            ]
        )
    left_ids, right_ids, n_shared, n_union = np.concatenate(links, axis=1)
    return {
        "left_id": left_ids,
        "right_id": right_ids,
        "n_shared": n_shared,
        "jaccard": n_shared / n_union,
    }


def _find_hamming_neighbors(
    sketches: np.ndarray, index: int, others: np.ndarray, max_distances: np.ndarray
) -> np.ndarray:
    """Return the indices in ``others`` within their maximum Hamming distance of sketch ``index``.

    Results are ordered nearest first, relative to each candidate's maximum distance.
    """
    distances = np.bitwise_count(sketches[others] ^ sketches[index]).sum(
        axis=1, dtype=np.int64
    )
    excess = distances - max_distances[others]
    return others[np.argsort(excess)[: np.count_nonzero(excess <= 0)]]


def _count_links(nodes: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Return the digest, ``node`` and ``n_links`` of each node whose documents have any links."""
    edges = links.select("left_id", "right_id").union(
        links.select("right_id", "left_id")
    )
    duplicate_counts = store(
        nodes.filter(F.col("copies") > 1).select(F.col("node").alias("other"), "copies")
    )
    neighbor_counts = (
        skew_join(edges.toDF("node", "other"), duplicate_counts, ["other"], "left")
        .groupBy("node")
        .agg(F.sum(F.coalesce("copies", F.lit(1))).alias("partners"))
    )
    n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    linked_nodes = nodes.join(neighbor_counts, "node", "left").filter(n_links > 0)
    return linked_nodes.select(*_DIGEST_COLUMNS, "node", n_links.alias("n_links"))
