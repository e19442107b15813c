"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. They are then sharded
by the pigeonhole principle: with 64 bits split into ``radius + 2`` blocks, two fingerprints within
the Hamming radius match on at least two blocks (Manku, Jain and Das Sarma, WWW 2007). Fingerprints
that match on a pair of blocks form a bucket with its own BK-tree, so each lookup searches only a
few small trees.

At radius 4 a pair of blocks has about 21 bits, so billions of unrelated fingerprints would make
every bucket oversized. Oversized buckets are therefore split by the same principle: near duplicates
match on at least one of ``radius + 1`` blocks of the remaining bits. Dense clusters of near
duplicates that stay oversized are split into parts, which are compared pairwise in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.bk_tree import BKForest
from adtally.llm.corpus import map_texts, row_key, text_bytes
from adtally.operators.frames import spread
from adtally.operators.graph import connected_components
from adtally.storage.scratch import ScratchDir, materialize

_SEED = 42
_NODE_BYTES = 24
_FOREST_SCHEMA = "shard long, part int, parts int, buckets array<long>, keys array<long>, edges array<long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    **search_options: int,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for every row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest non-null id. Null texts and texts without
    words have fingerprint 0 and are linked like any other. Other columns are not returned.
    ``search_options`` is passed to :func:`link_fingerprints`.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, search_options)
    return groups.select(
        F.col("row.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    **search_options: int,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    groups = _assign_groups(docs, shingle_words, max_distance, search_options)
    canonical_keys = groups.filter(F.col("row") == F.col("leader")).select("row")
    keyed_docs = docs.select(row_key().alias("row"), F.struct("*").alias("doc"))
    # Rows with the same id and text may differ in other columns, so break ties deterministically.
    tiebreaker = F.to_json(F.col("doc").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("row").orderBy(tiebreaker))
    canonical_docs = keyed_docs.join(canonical_keys, "row", "left_semi").withColumn(
        "copy", row_number
    )
    return canonical_docs.filter(F.col("copy") == 1).select("doc.*")


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are word n-grams, with A-Z lower-cased and repeats counted. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    def hash_text(data: bytes) -> int:
        words = data.lower().split()
        shifted_words = [
            words[start:] for start in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_text, texts.to_pylist()), pa.int64())

    return map_texts(hash_batch, text_bytes(), "long")


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    scratch: ScratchDir,
    shard_size: int = 4096,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the near-duplicate components of distinct fingerprints.

    The shards' trees are broadcast if they fit in ``broadcast_bytes``. Otherwise, each is shuffled
    only to the tasks that search it. A search emits at most one edge per fingerprint rather than
    every matching pair, which keeps the output small for dense clusters.
    """
    forests = scratch.keep(
        _build_shard_forests(fingerprints, radius, shard_size, scratch)
    )
    join_keys = ["shard", "part", "query_part"]
    queries = forests.select(
        "shard",
        F.col("part").alias("query_part"),
        F.explode(F.sequence(F.lit(0), "part")).alias("part"),
        F.col("buckets").alias("query_buckets"),
        F.col("keys").alias("query_keys"),
    )
    n_nodes = forests.select(F.sum(F.size("keys"))).first()[0] or 0
    if n_nodes * _NODE_BYTES <= broadcast_bytes:
        searches = queries.repartition(*join_keys).join(
            F.broadcast(forests), ["shard", "part"]
        )
    else:
        query_parts = F.explode(F.sequence("part", F.col("parts") - 1))
        searches = queries.join(
            forests.withColumn("query_part", query_parts).hint("merge"), join_keys
        )
    return searches.mapInArrow(partial(_search_forests, radius), "a long, b long")


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, search_options: dict
) -> DataFrame:
    """Return each ``row`` with its ``fingerprint`` and its group's canonical key (``leader``)."""
    texts = spread(docs.select("doc_id", "text"))
    doc_fingerprints = materialize(
        texts.select(
            row_key().alias("row"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col("row.id").isNull().alias("unnamed"), "row")
    with ScratchDir(docs.sparkSession) as scratch:
        distinct = scratch.keep(
            doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        edges = link_fingerprints(
            distinct.select("fingerprint"), radius, scratch, **search_options
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        members = distinct.join(components, "fingerprint", "left")
        members = scratch.keep(
            members.withColumn("component", F.nvl("component", "fingerprint"))
        )
        canonical_keys = members.groupBy("component").agg(
            F.min("first")["row"].alias("leader")
        )
        assignments = members.join(scratch.keep(canonical_keys), "component").select(
            "fingerprint", "leader"
        )
        return doc_fingerprints.join(materialize(assignments), "fingerprint")


def _build_block_masks(radius: int) -> tuple[list[int], list[list[int]]]:
    """Return bitmasks, as longs, for each block pair and for the blocks of its remaining bits."""

    def split_bits(excluded_mask: int, n_blocks: int) -> list[int]:
        free_bits = [1 << bit for bit in range(64) if not excluded_mask >> bit & 1]
        return [sum(free_bits[start::n_blocks]) for start in range(n_blocks)]

    def to_signed(masks: list) -> list:
        return np.array(masks, np.uint64).view(np.int64).tolist()

    pair_masks = [
        first | second for first, second in combinations(split_bits(0, radius + 2), 2)
    ]
    return to_signed(pair_masks), to_signed(
        [split_bits(mask, radius + 1) for mask in pair_masks]
    )


def _bucket(mask: Column, *within: str) -> Column:
    return F.xxhash64(*within, mask, F.col("fingerprint").bitwiseAND(mask))


def find_shared_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int, scratch: ScratchDir
) -> DataFrame:
    """Return each ``fingerprint`` with every ``bucket`` it shares and that bucket's ``count``.

    Any two fingerprints within the radius share a bucket. A bucket larger than ``bucket_size`` is
    split if that at least halves the number of candidate pairs.
    """
    pair_masks, child_masks = map(F.lit, _build_block_masks(radius))
    with_masks = fingerprints.select(
        "fingerprint", F.posexplode(pair_masks).alias("pair", "mask")
    )
    entries = with_masks.select(
        "fingerprint", "pair", _bucket(F.col("mask")).alias("bucket")
    )
    shared_buckets = scratch.keep(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = scratch.keep(entries.join(shared_buckets, "bucket"))
    oversized = members.filter(F.col("count") > bucket_size)
    if oversized.isEmpty():
        return members.drop("pair")

    child_entries = oversized.withColumn(
        "mask", F.explode(child_masks[F.col("pair")])
    ).select(
        "fingerprint",
        F.col("bucket").alias("parent"),
        F.col("count").alias("parent_count"),
        _bucket(F.col("mask"), "bucket").alias("bucket"),
    )
    child_sizes = scratch.keep(
        child_entries.groupBy("parent", "parent_count", "bucket").count()
    )
    pair_fraction = F.sum(F.pow(F.col("count") / F.col("parent_count"), 2)).alias(
        "pairs_left"
    )
    split_parents = (
        child_sizes.groupBy("parent")
        .agg(pair_fraction)
        .filter(F.col("pairs_left") <= 0.5)
    )
    split_parents = scratch.keep(split_parents.select("parent"))
    children = (
        child_sizes.filter(F.col("count") > 1)
        .join(split_parents, "parent")
        .select("bucket", "count")
    )
    rebucketed = child_entries.select("bucket", "fingerprint").join(
        scratch.keep(children), "bucket"
    )
    unchanged = members.join(
        split_parents.withColumnRenamed("parent", "bucket"), "bucket", "left_anti"
    )
    return scratch.keep(rebucketed.unionByName(unchanged.drop("pair")))


def _build_shard_forests(
    fingerprints: DataFrame, radius: int, shard_size: int, scratch: ScratchDir
) -> DataFrame:
    """Build one BK-forest per row, covering many small buckets or one part of an oversized one."""
    members = find_shared_buckets(fingerprints, radius, shard_size, scratch)
    n_shards = 1 + members.count() // shard_size
    n_parts = F.ceil(F.col("count") / shard_size).cast("int")
    sharded = members.select(
        F.when(n_parts > 1, F.col("bucket"))
        .otherwise(F.pmod("bucket", n_shards))
        .alias("shard"),
        F.pmod(F.hash("fingerprint"), n_parts).alias("part"),
        n_parts.alias("parts"),
        "bucket",
        "fingerprint",
    )
    return sharded.groupBy("shard", "part", "parts").applyInArrow(
        _build_forest, _FOREST_SCHEMA
    )


def _build_forest(shard: pa.Table) -> pa.Table:
    forest = BKForest.build(shard["bucket"].to_numpy(), shard["fingerprint"].to_numpy())
    group_keys = {name: shard[name][:1] for name in ("shard", "part", "parts")}
    return pa.table(
        group_keys | {name: [array] for name, array in forest._asdict().items()}
    )


def _search_forests(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns = ("query_buckets", "query_keys", *BKForest._fields)
    for batch in batches:
        for row in range(len(batch)):
            buckets, keys, *forest_arrays = (
                batch[name][row].values.to_numpy() for name in columns
            )
            forest = BKForest(*forest_arrays)
            unique_keys, key_indices = np.unique(
                np.concatenate([keys, forest.keys]), return_inverse=True
            )
            roots = np.arange(len(unique_keys))
            for queries, nodes in forest.search(buckets, keys, radius):
                roots = _union_sets(
                    roots, key_indices[queries], key_indices[len(keys) + nodes]
                )
            has_parent = roots != np.arange(len(unique_keys))
            yield pa.record_batch(
                {"a": unique_keys[has_parent], "b": unique_keys[roots[has_parent]]}
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets by union-find; ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
