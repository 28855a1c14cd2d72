"""Documents scored by masked pseudo-likelihood: a small network predicts every token from the tokens on both sides.

Tokens are all words that occur often enough in the corpus; rarer words are
spelled in pieces of a few bytes, and rare pieces in single bytes. So no two
words read alike, and the vocabulary and the weights grow with the corpus.

The hidden layer adds one table row for each neighbour; the output is a path
through a binary tree with a token at every leaf. Tasks train copies over all
documents, and their average is the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewise.llm.common import id_and_text

# Words and pieces that occur this often over all documents are tokens of their own.
MIN_COUNT = 5
PIECE_BYTES = 3
# Single bytes are always tokens: 256 inside a word and 256 at its end.
BYTES = 512
HIDDEN = 8
NEIGHBOURS = (-2, -1, 1, 2)
NEAR = HIDDEN * len(NEIGHBOURS)
BATCH = 32768
# Scoring changes no weights, so it takes more tokens at once: more of them are equal and share their way up the tree.
SCORE_BATCH = 16 * BATCH
# This many tokens below one node go up the tree together.
LONG_RUN = 512
CACHED_BYTES = 32768
CHUNK_BYTES = 2_000_000
# A task trains on about this many words, so that the copies to be averaged are few.
TASK_WORDS = 20_000_000
BLOCK_ROWS = 4096
_BASE = 0x9E3779B97F4A7C15
_CODES, _INNER, _FINAL = np.split(np.random.default_rng(1).integers(0, 1 << 64, 258, np.uint64), [256, 257])


@lru_cache(4)
def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2, ... modulo 2**64."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of a few texts as byte ranges, with 64-bit hashes of any range."""

    def __init__(self, texts: list[bytes]):
        self.raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        space = (self.raw == 32) | (self.raw - np.uint8(9) < 5)
        edges = np.flatnonzero(np.diff(space, prepend=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.borders = np.cumsum([0, *(len(text) + 1 for text in texts)])
        room = 1 << len(self.raw).bit_length()
        self.back = _powers(pow(_BASE, -1, 1 << 64), room)
        self.sums = np.zeros(len(self.raw) + 1, np.uint64)
        powers, sums = _powers(_BASE, room), self.sums[1:]
        for start in range(0, len(sums), CACHED_BYTES):
            part = slice(start, min(start + CACHED_BYTES, len(sums)))
            np.multiply(_CODES[self.raw[part]], powers[part], out=sums[part])
        np.cumsum(sums, out=sums)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]

    def keys(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends).view(np.int64)

    def pieces(self, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and keys of the pieces of the words ``rare``, and which of them end a word."""
        starts, ends = self.starts[rare], self.ends[rare]
        first, _ = _steps(starts, -(-(ends - starts) // PIECE_BYTES), PIECE_BYTES)
        last = np.repeat(ends, -(-(ends - starts) // PIECE_BYTES))
        until = np.minimum(first + PIECE_BYTES, last)
        final = until == last
        return first, until, (self.hashes(first, until) ^ np.where(final, _FINAL, _INNER)).view(np.int64), final

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, self.borders))


def _steps(starts: np.ndarray, counts: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """``counts`` positions from each start on, ``step`` apart, and the number of the start that each belongs to."""
    owner = np.repeat(np.arange(len(starts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[owner] + step * within, owner


class Vocabulary:
    """Token ids by key: single bytes come first, then words and pieces from the most frequent on."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        by_count = np.lexsort((keys, -counts))
        self.counts = np.concatenate([np.full(BYTES, MIN_COUNT), counts[by_count]])
        order = np.argsort(keys[by_count])
        self.keys, self.ids = keys[by_count][order], (order + BYTES).astype(np.int32)

    def __len__(self) -> int:
        return len(self.counts)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The token of every key, -1 where there is none."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        # Most words of a text come again: each is looked up once, in ascending order.
        keys, again = np.unique(keys, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ids[at], np.int32(-1))[again]


def sequence(texts: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all texts with two gaps around each, the places of the tokens, and tokens and words per text."""
    words = Words(texts)
    # Every token stands where its first byte stood.
    tokens = np.full(len(words.raw), -1, np.int32)
    tokens[words.starts] = found = vocabulary.find(words.keys())
    starts, ends, keys, final = words.pieces(np.flatnonzero(found < 0))
    tokens[starts] = found = vocabulary.find(keys)
    rare = np.flatnonzero(found < 0)
    single, owner = _steps(starts[rare], ends[rare] - starts[rare], 1)
    tokens[single] = words.raw[single] + 256 * (final[rare][owner] & (single + 1 == ends[rare][owner]))
    positions = np.flatnonzero(tokens >= 0)
    counts = words.per_text(positions)
    places = np.arange(len(positions)) + 2 * np.repeat(np.arange(1, len(counts) + 1), counts)
    out = np.full(len(positions) + 2 * len(counts) + 2, len(vocabulary), np.int64)
    out[places] = tokens[positions]
    return out, places, counts, words.per_text(words.starts)


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def _climbs(nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many nodes each leaf goes up a tree until ``LONG_RUN`` tokens have met, or the root is reached."""
    climbs, step = np.zeros(len(nodes), np.uint8), 0
    left = np.arange(len(nodes))
    while len(left):
        first = _firsts(nodes)
        short = (np.add.reduceat(counts[left], first) < LONG_RUN) & (nodes[first] > 1)
        short = np.repeat(short, np.diff(first, append=len(nodes)))
        left, nodes, step = left[short], nodes[short] >> 1, step + 1
        climbs[left] = step
    return climbs


class WindowNetwork:
    """One row of weights per token and one for the gap.

    Row ``i`` holds token ``i``'s part in the hidden layer for each neighbour's
    place, then the weights of the tree's node ``i``. Node ``i`` has the
    children ``2 i`` and ``2 i + 1``; the leaf of token ``i`` is the number of
    tokens plus ``i``.
    """

    WIDTH = NEAR + HIDDEN + 1

    def __init__(self, weights: np.ndarray):
        # Rows are read in ascending order, one column after the other.
        self.weights = np.asfortranarray(weights)
        self.tokens = len(weights) - 1
        self._slots = np.empty(len(weights), np.int32)

    def _distinct(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``rows`` holds each row's number for the last time, and for every entry which place that is."""
        self._slots[rows] = np.arange(len(rows))
        at = self._slots[rows]
        return np.flatnonzero(at == np.arange(len(rows))), at

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> WindowNetwork:
        """Small random neighbour rows, and nodes that give every token its share of the corpus."""
        size = len(counts)
        weights = np.zeros((size + 1, cls.WIDTH), np.float32, order="F")
        for start in range(0, size + 1, BLOCK_ROWS):
            weights[start:start + BLOCK_ROWS, :NEAR] = cls.first_neighbours(start)[:size + 1 - start]
        weights[:, -1] = cls.first_nodes(counts)
        return cls(weights)

    @staticmethod
    def first_neighbours(start: int) -> np.ndarray:
        """The neighbour weights that the ``BLOCK_ROWS`` rows from ``start`` begin with."""
        return np.random.default_rng([3, start]).standard_normal((BLOCK_ROWS, NEAR), np.float32) / 10

    @staticmethod
    def first_nodes(counts: np.ndarray) -> np.ndarray:
        """The last weight of every node at the beginning: how its children share the corpus."""
        size = len(counts)
        nodes = np.zeros(size + 1, np.float32)
        below = np.concatenate([np.zeros(size), counts])
        start = size
        while start > 1:  # nodes whose children are all summed up
            first = (start + 1) // 2
            below[first:start] = below[2 * first:2 * start:2] + below[2 * first + 1:2 * start:2]
            start = first
        nodes[1:size] = np.log(below[3::2] / below[2::2])
        return nodes

    def log_probabilities(self, ids: np.ndarray, places: np.ndarray,
                          learn: Callable[[np.ndarray, slice, np.ndarray], None] | None = None) -> np.ndarray:
        """The log-probability of each token given its neighbours.

        ``learn`` receives the slopes of their sum by the weights, as rows, columns and values; it may change those weights.
        """
        if not len(places):
            return np.empty(0)
        ids, places = ids[places[0] - 2:places[-1] + 3], places - places[0] + 2
        known = np.sort(ids[self._distinct(ids)[0]])
        self._slots[known] = np.arange(len(known))
        local = self._slots[ids]
        counts = np.bincount(local[places], minlength=len(known))
        tokens = np.flatnonzero(counts)
        climbs = _climbs(known[tokens] + self.tokens, counts[tokens])
        # Tokens that climb equally far side by side: those below a node of the tree are then one run.
        by_climb = np.argsort(climbs, kind="stable")
        tokens, climbs = tokens[by_climb], climbs[by_climb]
        rank = np.zeros(len(known), np.min_scalar_type(len(known)))
        rank[tokens] = np.arange(len(tokens))
        order = np.argsort(rank[local[places]], kind="stable")
        places = places[order]
        table = self.weights.T
        near = table[:NEAR].take(known, axis=1).reshape(len(NEIGHBOURS), HIDDEN, -1).transpose(0, 2, 1).copy()
        beside = [local[places + offset] for offset in NEIGHBOURS]
        hidden = np.ones((HIDDEN + 1, len(places)), near.dtype)
        hidden[:HIDDEN] = sum(rows.take(at, axis=0) for rows, at in zip(near, beside)).T
        np.tanh(hidden[:HIDDEN], out=hidden[:HIDDEN])
        found, back = np.zeros(len(places), near.dtype), np.zeros_like(hidden)
        rows, slopes = [], []

        def turn(score: np.ndarray, run: slice) -> np.ndarray:
            """Adds the log-chance of turns with these scores to ``found``; the slopes by the scores."""
            other = np.exp(-np.abs(score))
            loss = np.log(1 + other) - np.minimum(score, 0)
            found[run] -= loss.sum(axis=0) if loss.ndim > 1 else loss
            return np.where(score > 0, other, 1) / (1 + other) if learn else loss

        nodes, sizes = known[tokens] + self.tokens, counts[tokens]
        start = step = 0
        while len(nodes):
            # Long runs take the rest of their way to the root at once, as products of matrices.
            ready = np.searchsorted(climbs, step, "right")
            for node, size in zip(nodes[:ready].tolist(), sizes[:ready].tolist()):
                run, start = slice(start, start + size), start + size
                if node > 1:
                    way = node >> np.arange(node.bit_length() - 1)
                    side, way = (2 * (way & 1) - 1).astype(near.dtype), way >> 1
                    weights = side * table[NEAR:].take(way, axis=1)
                    error = turn(weights.T @ hidden[:, run], run)
                    if learn:
                        rows.append(way)
                        slopes.append(side * (hidden[:, run] @ error.T))
                        back[:, run] += weights @ error
            nodes, climbs, sizes = nodes[ready:], climbs[ready:], sizes[ready:]
            if len(nodes):
                # All others go up by one node.
                run, at = slice(start, None), np.repeat(np.arange(len(nodes)), sizes)
                side, nodes = (2 * (nodes & 1) - 1).astype(near.dtype), nodes >> 1
                weights = (side * table[NEAR:].take(nodes, axis=1)).take(at, axis=1)
                error = turn(np.einsum("ij,ij->j", weights, hidden[:, run]), run)
                if learn:
                    rows.append(nodes)
                    slopes.append(side * np.add.reduceat(error * hidden[:, run], np.cumsum(sizes) - sizes, axis=1))
                    weights *= error
                    back[:, run] += weights
                first = _firsts(nodes)
                nodes, climbs, sizes = nodes[first], climbs[first], np.add.reduceat(sizes, first)
            step += 1
        if learn:
            if rows:
                every = np.concatenate(rows)
                own, at = self._distinct(every)
                learn(every[own], slice(NEAR, None),
                      np.stack([np.bincount(at, unit)[own] for unit in np.concatenate(slopes, axis=1)]).T)
            back = (back[:HIDDEN] * (1 - hidden[:HIDDEN] ** 2)).astype(float)
            learn(known, slice(NEAR), np.stack([np.bincount(at, unit, len(known)) for at in beside for unit in back]).T)
        out = np.empty_like(found)
        out[order] = found
        return out

    def train(self, ids: np.ndarray, places: np.ndarray, past: np.ndarray, rate: float = 0.1) -> None:
        """One pass over the tokens in batches, each step scaled by the past slopes (Adagrad).

        ``past`` has one sum for a row's neighbour weights and one for its node.
        """
        def learn(rows: np.ndarray, columns: slice, slope: np.ndarray) -> None:
            part = int(columns.start is not None)
            sums = past[rows, part] + np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
            past[rows, part], scale = sums, rate / (np.sqrt(sums) + 1e-6)
            for weights, change in zip(self.weights.T[columns], slope.T):
                weights[rows] += scale * change

        for start in range(0, len(places), BATCH):
            self.log_probabilities(ids, places[start:start + BATCH], learn)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if texts:
        yield ids, texts


def build_vocabulary(texts: DataFrame) -> Vocabulary:
    """All words with ``MIN_COUNT`` occurrences or more, then all such pieces of the other words."""
    spark = texts.sparkSession

    def frequent(words: Vocabulary | None) -> tuple[np.ndarray, np.ndarray]:
        known = spark.sparkContext.broadcast(words)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, chunk in _chunks(batches):
                own = Words(chunk)
                keys = own.keys()
                if known.value is not None:
                    keys = own.pieces(np.flatnonzero(known.value.find(keys) < 0))[2]
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(keys, return_counts=True))], names=["key", "n"])

        counts = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        found = counts.where(F.col("n") >= MIN_COUNT).toArrow()
        return found["key"].to_numpy(), found["n"].to_numpy()

    words = frequent(None)
    pieces = frequent(Vocabulary(*words))
    return Vocabulary(*map(np.concatenate, zip(words, pieces)))


def train_network(documents: DataFrame) -> tuple[Vocabulary, WindowNetwork]:
    """The vocabulary and the network, both from all documents.

    The driver receives the vocabulary and one set of weights. Copies send how
    far they moved the rows they used, and count by their number of tokens.
    """
    texts = id_and_text(documents, as_bytes=True)
    context = documents.sparkSession.sparkContext
    vocabulary = build_vocabulary(texts)
    network = WindowNetwork.from_counts(vocabulary.counts)
    shared = context.broadcast(vocabulary)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = shared.value, 0
        own = WindowNetwork.from_counts(words.counts)
        past = np.zeros((len(own.weights), 2), np.float32)
        for _, chunk in _chunks(batches):
            ids, places, _, _ = sequence(chunk, words)
            own.train(ids, places, past)
            seen += len(places)
        used = np.flatnonzero(past.any(axis=1))
        nodes = WindowNetwork.first_nodes(words.counts) if seen else None
        for rows in np.split(used, np.flatnonzero(np.diff(used // BLOCK_ROWS)) + 1) if seen else ():
            # The first weights are worked out again, block by block, so that a task holds one set of them only.
            change, first = own.weights[rows], int(rows[0]) // BLOCK_ROWS * BLOCK_ROWS
            change[:, :NEAR] -= WindowNetwork.first_neighbours(first)[rows - first]
            change[:, -1] -= nodes[rows]
            yield pa.RecordBatch.from_pylist([{"block": first // BLOCK_ROWS, "seen": seen, "rows": rows.tobytes(),
                                               "change": change.astype(np.float16).tobytes()}])

    def average(copies: pa.Table) -> pa.Table:
        first = copies["block"][0].as_py() * BLOCK_ROWS
        total, seen = np.zeros((BLOCK_ROWS, WindowNetwork.WIDTH)), np.zeros((BLOCK_ROWS, 1))
        for copy in copies.sort_by([("seen", "ascending")]).to_pylist():
            rows = np.frombuffer(copy["rows"], np.int64) - first
            total[rows] += copy["seen"] * np.frombuffer(copy["change"], np.float16).reshape(len(rows), -1)
            seen[rows] += copy["seen"]
        rows = np.flatnonzero(seen)
        return pa.table({"rows": [(rows + first).tobytes()],
                         "change": [(total[rows] / seen[rows]).astype(np.float32).tobytes()]})

    tasks = int(max(context.defaultParallelism, vocabulary.counts.sum() // TASK_WORDS))
    copies = texts.coalesce(tasks).mapInArrow(train, "block long, seen long, rows binary, change binary")
    for rows, change in copies.groupBy("block").applyInArrow(average, "rows binary, change binary").toLocalIterator():
        rows = np.frombuffer(rows, np.int64)
        network.weights[rows] += np.frombuffer(change, np.float32).reshape(len(rows), -1)
    return vocabulary, network


def score_documents(documents: DataFrame, vocabulary: Vocabulary, network: WindowNetwork) -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word`` for every row: the summed log-probabilities of its tokens.

    ``per_word`` is their sum by the number of words, by which texts of
    different length compare; it is null for null, empty or blank texts.
    Repeated rows and rows without a doc_id keep their rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, network.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        own = WindowNetwork(weights)
        for doc_ids, chunk in _chunks(batches):
            ids, places, tokens, words = sequence(chunk, known)
            scores = [own.log_probabilities(ids, places[a:a + SCORE_BATCH]) for a in range(0, len(places), SCORE_BATCH)]
            total = np.concatenate(([0.0], np.cumsum(np.concatenate([np.empty(0), *scores]))))
            ends = np.cumsum(tokens)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(words), pa.array(total[ends] - total[ends - tokens])],
                names=["doc_id", "n_words", "log_likelihood"])

    scored = id_and_text(documents, as_bytes=True).mapInArrow(run, "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.expr("log_likelihood / nullif(n_words, 0)"))
