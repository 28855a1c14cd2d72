"""Byte-level BPE encoding and decoding with a published rank file.

Texts are split into pre-tokens, each encoded by itself in two tiers: a minimal
perfect hash finds pre-tokens that are whole vocabulary entries; the others are
merged by a heap of adjacent pairs over linked parts.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from slidewise.llm.common import id_and_text

# Pre-tokens that a Python process remembers before it starts afresh (about 50 MB).
REMEMBERED = 250_000


def read_ranks(path: str) -> list[bytes]:
    """Vocabulary entries by rank, from lines of a base64 entry and its rank."""
    with open(path, "rb") as lines:
        entries = {int(rank): base64.b64decode(entry) for entry, rank in map(bytes.split, lines)}
    return [entries[i] for i in range(len(entries))]


def _category_class(initial: str, last: int) -> str:
    """Regular-expression ranges of the characters up to ``last`` whose Unicode category starts with ``initial``."""
    codes = (c for c in range(last + 1) if unicodedata.category(chr(c))[0] == initial)
    out = []
    for _, run in groupby(enumerate(codes), lambda pair: pair[1] - pair[0]):
        run = [code for _, code in run]
        out.append(f"{re.escape(chr(run[0]))}-{re.escape(chr(run[-1]))}")
    return "".join(out)


def pre_token_pattern(last: int = sys.maxunicode) -> re.Pattern:
    r"""English contractions, then runs of letters, numbers or other signs with one space before, then white space.

    The same as ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``, with the Unicode
    classes written out because the standard library has none. ``last`` is the largest character that texts hold:
    classes within the first 65,536 characters are a plain lookup and several times as fast.
    """
    letter, number = _category_class("L", last), _category_class("N", last)
    space = r"\t-\r \x85\xa0  -     　"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


def joined_entries(vocabulary: list[bytes], ids: list[int]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(vocabulary.__getitem__, ids))


class PerfectHash:
    """A minimal perfect hash of fixed keys: ``n`` keys in ``n`` slots, one probe per lookup.

    Keys fall into small buckets; each bucket, the fullest first, gets the
    first shift that sends all its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.shifts = np.zeros(max(1, self.size // 3), np.int64).tolist()
        self.slots: list[int] = [-1] * self.size
        self.keys = keys
        buckets: dict[int, list[int]] = {}
        for index, key in enumerate(keys):
            buckets.setdefault(xxh64_intdigest(key) % len(self.shifts), []).append(index)
        for bucket, members in sorted(buckets.items(), key=lambda item: -len(item[1])):
            hashes = [xxh64_intdigest(keys[i]) for i in members]
            shift = 0
            while True:
                chosen = {self._slot(h, shift) for h in hashes}
                if len(chosen) == len(members) and all(self.slots[s] < 0 for s in chosen):
                    break
                shift += 1
            self.shifts[bucket] = shift
            for index, h in zip(members, hashes):
                self.slots[self._slot(h, shift)] = index

    def _slot(self, h: int, shift: int) -> int:
        return ((h ^ (shift * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 >> 32 & 0xFFFFFFFF) % self.size

    def get(self, key: bytes) -> int:
        """The key's index in the list it was built from, or -1."""
        h = xxh64_intdigest(key)
        index = self.slots[self._slot(h, self.shifts[h % len(self.shifts)])]
        return index if self.keys[index] == key else -1


class BytePairCoder(dict):
    """Encodes and decodes single texts; built once and sent to every task (its size is the vocabulary's).

    As a dictionary it holds the ids of the pre-tokens met so far.
    """

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.whole = PerfectHash(vocabulary)
        ranks = {entry: rank for rank, entry in enumerate(vocabulary)}
        self.single = [ranks[bytes([byte])] for byte in range(256)]
        # The rank of two adjacent parts joined, by both parts' ids.
        self.joined = {ranks[entry[:i]] << 32 | ranks[entry[i:]]: rank for entry, rank in ranks.items()
                       for i in range(1, len(entry)) if entry[:i] in ranks and entry[i:] in ranks}
        self.pattern, self.narrow_pattern = pre_token_pattern(), pre_token_pattern(0xFFFF)
        self.wide = re.compile("[\U00010000-\U0010FFFF]")

    def __missing__(self, token: str) -> tuple[int, ...]:
        raw = token.encode()
        index = self.whole.get(raw)
        ids = self[token] = (index,) if index >= 0 else self.merge(raw)
        return ids

    def encode(self, text: str) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        tokens = (self.pattern if self.wide.search(text) else self.narrow_pattern).findall(text)
        return list(chain.from_iterable(map(self.__getitem__, tokens)))

    def decode(self, ids: list[int]) -> bytes:
        return joined_entries(self.vocabulary, ids)

    def merge(self, token: bytes) -> tuple[int, ...]:
        """Joins the adjacent pair of lowest rank, the leftmost first, until no pair is in the vocabulary.

        A part is known by its start; ``after`` links it to the next part's
        start, ``before`` to the last one's. A heap entry holds a pair's rank
        and start in one integer, and is stale once another pair starts there.
        """
        joined, n = self.joined.get, len(token)
        ids = [self.single[byte] for byte in token]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = [joined(a << 32 | b, -1) for a, b in zip(ids, ids[1:])]
        heap = [rank * n + start for start, rank in enumerate(pairs) if rank >= 0]
        pairs.append(-1)
        heapify(heap)
        while heap:
            rank, start = divmod(heappop(heap), n)
            if pairs[start] != rank:
                continue
            middle = after[start]
            after[start] = end = after[middle]
            ids[start], pairs[middle], pairs[start] = rank, -1, -1
            if end < n:
                before[end] = start
                pairs[start] = pair = joined(rank << 32 | ids[end], -1)
                if pair >= 0:
                    heappush(heap, pair * n + start)
            previous = before[start]
            if previous >= 0:
                pairs[previous] = pair = joined(ids[previous] << 32 | rank, -1)
                if pair >= 0:
                    heappush(heap, pair * n + previous)
        out, start = [], 0
        while start < n:
            out.append(ids[start])
            start = after[start]
        return tuple(out)


def encode_documents(documents: DataFrame, coder: BytePairCoder) -> DataFrame:
    """``doc_id, ids`` for every row: the text's token ids as packed little-endian unsigned 32-bit integers.

    No special tokens are added or recognised. A null or empty text has no ids;
    rows with a null or repeated doc_id are encoded like any other.
    """
    shared = documents.sparkSession.sparkContext.broadcast(coder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            ids = [np.array(own.encode(t.as_py()), "<u4").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())],
                                             names=["doc_id", "ids"])

    return id_and_text(documents).mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, coder: BytePairCoder) -> DataFrame:
    """``doc_id, ids, decoded`` for rows of ``doc_id, ids``: the UTF-8 bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(coder.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            texts = [joined_entries(vocabulary, np.frombuffer(ids.as_py() or b"", "<u4").tolist())
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"),
                                              pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
