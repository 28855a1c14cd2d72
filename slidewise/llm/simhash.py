"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked through sharded BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewise.llm.bktree import BKTree
from slidewise.llm.common import stored
from slidewise.llm.components import connected_components
from slidewise.llm.words import shingle_hashes

SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints in one shard tree; a fuller shard is held as several trees.
TREE_SIZE = 1024


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned integer; 0 if it has no words.

    ASCII letters are lower-cased. A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    hashes = shingle_hashes(text.lower().split(), shingle_words)
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, fp`` per row: the fingerprint's 64 bits as a signed long, and XXH64 of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64,
                                batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))],
                names=["doc_id", "text_hash", "fp"])

    text = F.coalesce(documents["text"].cast("string"), F.lit(""))
    rows = documents.select(documents["doc_id"].cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                            text.cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fp long")


def shard_masks(fingerprint_count: int, max_bits: int = MAX_BITS, shard_size: int = 256) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_bits`` agree under at least one.

    The 64 bits are cut into blocks; ``max_bits`` differing bits leave all but
    that many blocks equal. With more fingerprints there are more blocks, so
    that a shard of evenly spread ones stays near ``shard_size`` or below.
    """
    blocks = max_bits + 1
    while blocks < 12 and fingerprint_count > shard_size * 2 ** (64 * (blocks - max_bits) // blocks):
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """``a, b``: links that join all fingerprints (column ``fp``) within ``max_bits`` of each other.

    Fingerprints that agree under a mask form a shard, held as one or more
    BK-trees of about ``tree_size`` members. Each tree is joined with its
    shard's fingerprints (Spark broadcasts the trees if they are small enough
    and shuffles them by shard if not), which follow only edges within the
    radius. A search gives a link only where it joins two groups not yet
    joined in that tree, so a dense group gives as many links as members.
    """
    masks = shard_masks(distinct.count(), max_bits)
    shards = distinct.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("shard"))
    full = shards.groupBy("shard").count().where(F.col("count") > 1)
    trees = stored(
        shards.join(full, "shard")
        .withColumn("tree", F.expr(f"pmod(xxhash64(fp), ceil(count / {tree_size}))"))
        .groupBy("shard", "tree").agg(F.collect_list("fp").alias("members")), "bk_trees")
    asked = trees.select("shard", F.col("tree").alias("asking"), F.col("members").alias("queries"))
    blocks = trees.join(asked, "shard").where("tree <= asking").select(
        "members", "queries", (F.col("tree") == F.col("asking")).alias("same"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for row in batch.to_pylist():
                for a, b in _joining_links(row["members"], row["queries"], row["same"], max_bits):
                    left.append(a)
                    right.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())],
                                             names=["a", "b"])

    return blocks.mapInArrow(search, "a long, b long").distinct()


def _joining_links(members: list[int], queries: list[int], same: bool, radius: int) -> Iterator[tuple[int, int]]:
    """Links between the queries and one tree that still join separate groups."""
    group: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := group.get(x, x)) != x:
            group[x] = x = group.get(up, up)
        return x

    bits = (1 << 64) - 1
    tree = BKTree(() if same else (m & bits for m in members))
    for query in queries:
        found = tree.within(query & bits, radius)
        if same:
            tree.add(query & bits)
        for other in found:
            other = other - (1 << 64) if other >> 63 else other
            a, b = top(query), top(other)
            if a != b:
                group[max(a, b)] = min(a, b)
                yield query, other


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, text_hash, fp, component_id, group_fp`` for every row of ``documents``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included, and ``group_fp`` names the group. A null text counts as empty,
    and texts without words have fingerprint 0 and are linked like any other.
    Rows without a doc_id are grouped too; a group of only such rows has a null
    ``component_id``. Repeated rows each keep their row. An empty table gives
    an empty result.
    """
    rows = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    groups = connected_components(linked_fingerprints(distinct, max_bits), "a", "b")
    named = stored(distinct.join(groups, distinct["fp"] == groups["node"], "left")
                   .select("fp", "first_id", F.coalesce("component", "fp").alias("group_fp")), "fingerprint_groups")
    smallest = named.groupBy("group_fp").agg(F.min("first_id").alias("component_id"))
    labels = stored(named.join(smallest, "group_fp").select("fp", "group_fp", "component_id"), "fingerprint_labels")
    return rows.join(labels, "fp").select("doc_id", "text_hash", "fp", "component_id", "group_fp")


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one row of every near-duplicate group, all columns as they were.

    The row with the smallest doc_id stays (a row without one only if the whole
    group has none); among rows of that doc_id the one with the smallest text
    hash, and of equal rows one.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    rows = groups.groupBy("group_fp", "doc_id", "text_hash").count()
    keep = stored(rows.groupBy("group_fp").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "count")).alias("kept"))
        .select("kept.*"), "kept_documents")
    text_hash = F.xxhash64(F.coalesce(documents["text"].cast("string"), F.lit("")))

    def rows_of(table: DataFrame) -> DataFrame:
        same = documents["doc_id"].eqNullSafe(table["doc_id"]) & (text_hash == table["text_hash"])
        return documents.join(table, same, "left_semi")

    return rows_of(keep.where("count = 1")).union(
        rows_of(keep.where("count > 1")).dropDuplicates(["doc_id", "text"]))
