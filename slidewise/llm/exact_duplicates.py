"""Exact de-duplication that compares whole texts and spreads much-copied ones.

Copies are combined in three stages, each comparing the full normalised texts:

1. every task combines the copies among the rows it reads, a bounded amount of
   text at a time, so a text that fills a third of the table goes on as one row
   per chunk;
2. those rows meet by digest. A digest that is still frequent is dealt over
   ``SALTS`` groups first;
3. what remains of the frequent ones is combined over all salts.

Rows remember the group they joined by a number, so no list of members is ever
built.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slidewise.llm.common import stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Text that a task holds while it looks for copies among its own rows.
CHUNK_BYTES = 16 << 20
SALTS = 64
# A digest is frequent if over this many groups of stage 1 have it, and over 1 / MAX_FREQUENT of all: so there are at
# most MAX_FREQUENT of them, and their list can be broadcast.
FREQUENT_FROM = 100
MAX_FREQUENT = 100_000

_LOCAL = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("local_group", pa.int64()),
                    ("chars", pa.int64()), ("copies", pa.int64()), ("text", pa.binary())])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, int, bytes]]]:
    rows, size = [], 0
    for batch in batches:
        for doc_id, chars, text in zip(batch["doc_id"], batch["chars"], batch["text"]):
            rows.append((doc_id.as_py(), chars.as_py(), text.as_py().translate(None, WHITE_SPACE)))
            size += len(rows[-1][2])
            if size >= CHUNK_BYTES:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def _combine_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers equal texts alike; only the best row of each goes on with its text and the number of copies."""
    number = TaskContext.get().partitionId() << 40
    for rows in _chunks(batches):
        groups: dict[bytes, int] = {}
        member_of = [groups.setdefault(text, len(groups)) for _, _, text in rows]
        best, copies = [None] * len(groups), [0] * len(groups)
        for at, ((doc_id, chars, _), group) in enumerate(zip(rows, member_of)):
            rank = (-chars, doc_id is None, doc_id or 0, at)
            copies[group] += 1
            if best[group] is None or rank < best[group]:
                best[group] = rank
        digests = [sha256(text).digest() for text in groups]
        winner = [best[group][3] == at for at, group in enumerate(member_of)]
        yield pa.RecordBatch.from_arrays([
            pa.array([row[0] for row in rows], pa.int64()), pa.array([digests[g] for g in member_of], pa.binary()),
            pa.array([number + g for g in member_of], pa.int64()), pa.array([row[1] for row in rows], pa.int64()),
            pa.array([copies[g] if w else None for g, w in zip(member_of, winner)], pa.int64()),
            pa.array([row[2] if w else None for row, w in zip(rows, winner)], pa.binary())], schema=_LOCAL)
        number += len(groups)


def _combine(groups: DataFrame, *keys: str) -> DataFrame:
    """Adds the best of the groups with equal text (``into``, ``keep_id``) and the number of their copies (``size``)."""
    equal = Window.partitionBy(*keys, "text")
    best = equal.orderBy(F.col("chars").desc(), F.col("doc_id").asc_nulls_last(), "local_group")
    return groups.select("*", F.first("local_group").over(best).alias("into"), F.first("doc_id").over(best).alias("keep_id"),
                         F.sum("copies").over(equal).alias("size"))


def exact_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``documents``.

    Texts are equal if they are so without ASCII white space; null counts as
    empty, and empty texts are equal. Of each group the row with the longest
    original text stays, then the one with the smallest doc_id (null last);
    among repeated rows it is one of them. Other columns are not looked at, and
    an empty table gives an empty result.
    """
    text = F.coalesce(documents["text"].cast("string"), F.lit(""))
    rows = documents.select(documents["doc_id"].cast("long").alias("doc_id"),
                            F.char_length(text).cast("long").alias("chars"), text.cast("binary").alias("text"))
    local = stored(rows.mapInArrow(
        _combine_locally, "doc_id long, digest binary, local_group long, chars long, copies long, text binary"),
        "exact-duplicates")
    winners = local.where("copies is not null")

    often = max(FREQUENT_FROM, winners.count() // MAX_FREQUENT)
    frequent = winners.groupBy("digest").count().where(F.col("count") > often).select("digest", F.lit(True).alias("hot"))
    salted = winners.join(F.broadcast(frequent), "digest", "left").withColumn(
        "salt", F.when(F.col("hot"), F.pmod(F.xxhash64("local_group"), F.lit(SALTS))).otherwise(0))
    by_salt = stored(_combine(salted, "digest", "salt").select(
        "local_group", "digest", "hot", "into", "keep_id", "size", F.col("chars"),
        F.when(F.col("hot") & (F.col("into") == F.col("local_group")), F.col("text")).alias("text")), "exact-duplicates")
    over_salts = _combine(by_salt.where("text is not null").select(
        "digest", "text", "chars", "local_group", F.col("keep_id").alias("doc_id"), F.col("size").alias("copies")), "digest")
    over_salts = over_salts.select(F.col("local_group").alias("into"), F.col("into").alias("last_into"),
                                   F.col("keep_id").alias("last_keep_id"), F.col("size").alias("last_size"))
    groups = by_salt.select("local_group", "into", "keep_id", "size").join(over_salts, "into", "left")
    changed = F.col("last_into").isNotNull()
    groups = groups.select("local_group", *[F.when(changed, F.col(f"last_{name}")).otherwise(F.col(name)).alias(name)
                                            for name in ("into", "keep_id", "size")])
    return local.select("doc_id", "digest", "local_group", "copies").join(groups, "local_group").select(
        "doc_id", "keep_id", F.col("size").alias("group_size"),
        (F.col("copies").isNotNull() & (F.col("into") == F.col("local_group"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
