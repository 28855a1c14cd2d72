"""Substring de-duplication: suffixes are split by prefixes into groups that fit in memory, each a sorted suffix tree.

A suffix starts at every word. Two suffixes share a node ``depth`` words deep
exactly if their first ``depth`` words are equal, so the nodes that matter here,
those at least ``window`` words deep with suffixes of several documents below
them, are the runs of equal ``window``-word prefixes in a group's sorted order.
Prefixes are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slidewise.llm.common import id_and_text

WINDOW_WORDS = 13
# Suffixes that a group holds, and words that a task collects before it deals them out.
GROUP_SIZE = 250_000
CHUNK_WORDS = 400_000
# Prefixes are counted in this many slots for each length in words; the shortest one that is rare enough is used.
SLOTS = 1 << 14
PREFIX_LENGTHS = (1, 2, 4, 8)
NO_ID = (1 << 63) - 1


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes, in order."""
    out = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


class Suffixes:
    """All suffixes of at least ``window`` words of a few texts, by the hashes of their prefixes."""

    def __init__(self, doc_ids: list[int], texts: list[bytes], window: int):
        words = [text.split() for text in texts]
        self.counts = np.fromiter(map(len, words), np.int64, len(words))
        hashes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(words)), np.uint64, int(self.counts.sum()))
        self.powers = {1: hashes}
        size = 2
        while size <= max(window, PREFIX_LENGTHS[-1]) and len(hashes) >= size:
            half = self.powers[size // 2]
            self.powers[size] = _mix(half[:len(half) - size // 2], half[size // 2:])
            size *= 2
        ends = np.repeat(np.cumsum(self.counts), self.counts)
        self.starts = np.flatnonzero(np.arange(len(hashes)) + window <= ends)
        self.owners = np.repeat(np.array(doc_ids, np.int64), self.counts)[self.starts]
        self.keys = self.prefixes(window)

    def prefixes(self, length: int) -> np.ndarray:
        """The hash of every suffix's first ``length`` words, put together from runs of 1, 2, 4, ... words."""
        out, done = None, 0
        if not len(self.starts):
            return np.empty(0, np.uint64)
        for size in sorted((s for s in (1 << i for i in range(32)) if s & length), reverse=True):
            part = self.powers[size][self.starts + done]
            out, done = part if out is None else _mix(out, part), done + size
        return out

    def slots(self) -> Iterator[np.ndarray]:
        """For each length in ``PREFIX_LENGTHS``, the slot of every suffix's prefix."""
        for length in PREFIX_LENGTHS:
            yield (self.prefixes(length) % np.uint64(SLOTS)).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Suffixes]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= 6 * CHUNK_WORDS:
                yield Suffixes(ids, texts, window)
                ids, texts, size = [], [], 0
    if texts:
        yield Suffixes(ids, texts, window)


def prefix_counts(texts: DataFrame, window: int) -> np.ndarray:
    """How many suffixes have a prefix in each slot, by length (rows), over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(PREFIX_LENGTHS), SLOTS), np.int64)
        for chunk in _chunks(batches, window):
            for row, slots in zip(counts, chunk.slots()):
                row += np.bincount(slots, minlength=SLOTS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], names=["slot", "n"])

    found = np.zeros(len(PREFIX_LENGTHS) * SLOTS, np.int64)
    for slot, n in texts.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        found[slot] = n
    return found.reshape(len(PREFIX_LENGTHS), SLOTS)


class PrefixGroups:
    """Groups of about ``group_size`` suffixes; equal windows always fall into the same one."""

    def __init__(self, counts: np.ndarray, group_size: int):
        self.fits = counts <= group_size
        self.fits[-1] = True
        self.groups = np.full(counts.shape, -1, np.int64)
        number, held = 0, 0
        for row, slot in zip(*np.nonzero(self.fits & (counts > 0))):
            if held and held + counts[row, slot] > group_size:
                number, held = number + 1, 0
            self.groups[row, slot] = number
            held += counts[row, slot]

    def of(self, suffixes: Suffixes) -> np.ndarray:
        out = np.full(len(suffixes.starts), -1, np.int64)
        for fits, groups, slots in zip(self.fits, self.groups, suffixes.slots()):
            out = np.where((out < 0) & fits[slots], groups[slots], out)
        return out


def _later(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a smaller owner has the same key, and which rows are the first of their key's smallest owner."""
    order = np.lexsort((owners, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    runs = np.cumsum(new) - 1
    later, first = np.empty(len(keys), bool), np.zeros(len(keys), bool)
    later[order] = owners[order] > owners[order][new][runs]
    first[order[new]] = True
    return later, first


def _small_steps(owners: np.ndarray) -> bytes:
    """Ascending owners as their differences, byte by byte, so that the many zero bytes lie together and compress."""
    return np.diff(owners, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_steps(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())


def _packed(targets: np.ndarray, owners: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row per target with its owners and keys as binary arrays, sorted by owner."""
    order = np.lexsort((owners, targets))
    targets, owners, keys = targets[order], owners[order], keys[order]
    edges = np.flatnonzero(np.concatenate(([True], targets[1:] != targets[:-1]))) if len(targets) else np.empty(0, int)
    spans = list(zip(edges.tolist(), [*edges[1:].tolist(), len(targets)]))
    return pa.RecordBatch.from_arrays(
        [pa.array(targets[edges]), pa.array([_small_steps(owners[a:b]) for a, b in spans], pa.binary()),
         pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary())], names=["target", "owners", "keys"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (np.concatenate([np.empty(0, np.int64), *map(_from_steps, table.column("owners").to_pylist())]),
            np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64))


PACKED = "target long, owners binary, keys binary"


def repeated_windows(texts: DataFrame, window: int, group_size: int, places: int) -> DataFrame:
    """Windows that a document with a smaller doc_id also has, packed by ``doc_id`` modulo ``places`` (``target``).

    A task settles what it can among its own texts and sends each window only
    for its smallest document, so a passage found everywhere reaches its group
    once per task. What is settled travels along under negative targets.
    """
    groups = PrefixGroups(prefix_counts(texts, window), group_size)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, window):
            later, first = _later(chunk.keys, chunk.owners)
            target = np.where(later, -1 - chunk.owners % places, groups.of(chunk))
            sent = later | first
            yield _packed(target[sent], chunk.owners[sent], chunk.keys[sent])

    def settle(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        owners, keys = _unpacked(table)
        if key[0].as_py() >= 0:
            later, _ = _later(keys, owners)
            owners, keys = owners[later], keys[later]
        return pa.Table.from_batches([_packed(owners % places, owners, keys)])

    return texts.mapInArrow(deal, PACKED).groupBy("target").applyInArrow(settle, PACKED)


def without_repeated_text(documents: DataFrame, window: int = WINDOW_WORDS,
                          group_size: int = GROUP_SIZE) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row: the text without passages found in earlier documents.

    Every word goes that lies in a run of ``window`` words which also starts in
    a document with a smaller doc_id; ``kept`` holds the others, joined by one
    space. Words are separated by ASCII white space. Null and empty texts have
    no words. Repeated rows of one doc_id are not compared with each other, and
    rows without a doc_id come after all others.
    """
    texts = id_and_text(documents, as_bytes=True).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A prime number of places, as ids that rise in steps would otherwise crowd a few of them.
    places = next(n for n in count(1 + size // (6 * group_size)) if all(n % k for k in range(2, isqrt(n) + 1)))
    repeated = repeated_windows(texts, window, group_size, places)

    def remove(own: pa.Table, found: pa.Table) -> pa.Table:
        owners, keys = _unpacked(found)
        order = np.argsort(owners, kind="stable")
        owners, keys = owners[order], keys[order]
        ids, kept, counts, removed = own.column("doc_id").to_pylist(), [], [], []
        for doc_id, text in zip(ids, own.column("text").to_pylist()):
            words = text.split()
            counts.append(len(words))
            a, b = np.searchsorted(owners, doc_id), np.searchsorted(owners, doc_id, side="right")
            if a < b and len(words) >= window:
                starts = np.flatnonzero(np.isin(Suffixes([doc_id], [text], window).keys, keys[a:b]))
                change = np.zeros(len(words) + 1, np.int64)
                change[starts] += 1
                change[starts + window] -= 1
                stays = np.cumsum(change)[:-1] == 0
                words = [word for word, stay in zip(words, stays.tolist()) if stay]
            kept.append(b" ".join(words))
            removed.append(counts[-1] - len(words))
        return pa.table({"doc_id": pa.array([None if i == NO_ID else i for i in ids], pa.int64()),
                         "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})

    by_place = texts.withColumn("target", F.pmod("doc_id", F.lit(places))).groupBy("target")
    return by_place.cogroup(repeated.groupBy("target")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept binary").withColumn("kept", F.col("kept").cast("string"))
