"""Benchmark leaks in documents: BM25 search of every passage with block-max WAND, then a check of shared wording.

The terms are pairs of neighbouring words: a passage then seldom shares terms
with an item by chance, and the bound on its score ends most searches at once.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewise.llm.common import id_and_text

SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
# Items are indexed in pieces of this many words. Words put between those of an item cost four of its runs at each
# place, so a copy with 80% of them still has 11 words or more in a row somewhere, and with them a whole piece.
PIECE_WORDS = 6
# Passages end where a pair of words is in no item. Longer ones are cut, with as much overlap as a piece needs.
PASSAGE_PAIRS = 64
BLOCK_SIZE = 16
# Items whose index is sent to the tasks at once; more items are searched in several passes.
ITEMS_PER_INDEX = 50_000
_WORD = re.compile(r"\w+")


def normal_words(text: str) -> list[str]:
    """Lower-cased runs of letters, digits and underscores."""
    return _WORD.findall(text.lower())


def shingles(words: list[str], size: int = SHINGLE_WORDS) -> set[tuple[str, ...]]:
    """All runs of ``size`` words; a shorter text is one run."""
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def word_pairs(words: list[str]) -> list[tuple[str, str]]:
    """Neighbouring words; a single word is paired with nothing."""
    return list(zip(words, words[1:])) or [(word, "") for word in words]


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's words up to its last sentence, and those of the last sentence.

    Where that leaves less than one run of five words on either side, the
    answer is the last third of the words.
    """
    words = normal_words(text)
    last = normal_words(re.split(r"[.!?\n]\s*(?=\S)", text.rstrip())[-1])
    tail = len(last) if SHINGLE_WORDS <= len(last) <= len(words) - SHINGLE_WORDS else len(words) // 3
    return words[:len(words) - tail], words[len(words) - tail:]


@dataclass
class Postings:
    """The pieces that hold a term, ascending, with the term's score in each and the highest scores by block."""

    pieces: list[int] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    top: float = 0.0
    block_tops: list[float] = field(default_factory=list)

    def close(self) -> None:
        self.block_tops = [max(self.scores[i:i + BLOCK_SIZE]) for i in range(0, len(self.scores), BLOCK_SIZE)]
        self.top = max(self.block_tops)


class ItemIndex:
    """An inverted index of the pieces of test items with BM25 scores, each as a share of its piece's own score."""

    def __init__(self, items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75, min_overlap: float = MIN_OVERLAP):
        self.min_overlap = min_overlap
        self.parts: list[tuple[int, set, set]] = []
        pieces: list[tuple[int, Counter]] = []
        for item_id, text in items:
            question, answer = question_and_answer(text)
            words = question + answer
            if not words:
                continue
            last = max(0, len(words) - PIECE_WORDS)
            for start in (*range(0, last, PIECE_WORDS), last):
                pieces.append((len(self.parts), Counter(word_pairs(words[start:start + PIECE_WORDS]))))
            # Runs across the border belong to the answer, so that every run of the item counts once.
            whole, asked = shingles(words), shingles(question)
            self.parts.append((item_id, asked, whole - asked))
        self.item_of = [item for item, _ in pieces]
        held_by = Counter(term for _, terms in pieces for term in terms)
        mean = sum(terms.total() for _, terms in pieces) / max(1, len(pieces))
        self.terms: dict[tuple[str, str], int] = {}
        self.postings: list[Postings] = []
        for number, (_, terms) in enumerate(pieces):
            norm = k1 * (1 - b + b * terms.total() / mean)
            scores = {term: math.log(1 + (len(pieces) - held_by[term] + 0.5) / (held_by[term] + 0.5))
                      * n * (k1 + 1) / (n + norm) for term, n in terms.items()}
            whole = sum(scores.values())
            for term, score in scores.items():
                at = self.terms.setdefault(term, len(self.terms))
                if at == len(self.postings):
                    self.postings.append(Postings())
                self.postings[at].pieces.append(number)
                self.postings[at].scores.append(score / whole)
        for postings in self.postings:
            postings.close()
        self.tops = [p.top for p in self.postings]

    def search(self, terms: set[int], least: float) -> list[int]:
        """All pieces that score ``least`` or more for a passage with these terms (block-max WAND)."""
        least -= 1e-9
        if sum(map(self.tops.__getitem__, terms)) < least:
            return []
        # A cursor: its current piece, its postings, its position in them.
        cursors = [[p.pieces[0], i, 0] for i in terms for p in (self.postings[i],)]
        found = []
        while True:
            cursors.sort()
            bound = 0.0
            for pivot, (piece, term, _) in enumerate(cursors):
                bound += self.tops[term]
                if bound >= least:
                    break
            else:
                return found
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == piece:
                pivot += 1
            ahead = cursors[:pivot + 1]
            self._advance(ahead, piece)
            here = [(self.postings[term], at) for now, term, at in ahead if now == piece]
            if sum(p.block_tops[at // BLOCK_SIZE] for p, at in here) >= least:
                if sum(p.scores[at] for p, at in here) >= least:
                    found.append(piece)
            self._advance(ahead, piece + 1)
            cursors = [c for c in cursors if c[0] >= 0]

    def _advance(self, cursors: list[list[int]], piece: int) -> None:
        """Moves cursors to their first piece from ``piece`` on; -1 marks the end."""
        for cursor in cursors:
            if 0 <= cursor[0] < piece:
                pieces = self.postings[cursor[1]].pieces
                cursor[2] = at = bisect_left(pieces, piece, cursor[2])
                cursor[0] = pieces[at] if at < len(pieces) else -1

    def passages(self, words: list[str]) -> Iterator[set[int]]:
        """The terms of every stretch of words whose pairs all occur in items."""
        known = list(map(self.terms.get, word_pairs(words)))
        known.append(None)
        start = 0
        while start < len(known):
            end = known.index(None, start)
            for at in range(start, max(start + 1, end - PIECE_WORDS), PASSAGE_PAIRS - PIECE_WORDS):
                if at < end:
                    yield set(known[at:min(at + PASSAGE_PAIRS, end)])
            start = end + 1

    def leaks(self, text: str) -> list[tuple[int, float, float, float]]:
        """``item_id, overlap, question_overlap, answer_overlap`` for every item that the text holds."""
        words = normal_words(text)
        candidates = {self.item_of[piece] for terms in self.passages(words) for piece in self.search(terms, 1.0)}
        if not candidates:
            return []
        own, out = shingles(words), []
        for item in sorted(candidates):
            item_id, question, answer = self.parts[item]
            shared = len(question & own), len(answer & own)
            overlap = sum(shared) / (len(question) + len(answer))
            by_part = [n / len(part) if part else overlap for n, part in zip(shared, (question, answer))]
            if overlap >= self.min_overlap and min(by_part) >= self.min_overlap / 2:
                out.append((item_id, overlap, *by_part))
        return out


def benchmark_leaks(documents: DataFrame, items: DataFrame, items_per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """``doc_id, item_id, overlap, question_overlap, answer_overlap``: test items found in documents.

    ``items`` has ``item_id`` and ``text``. Every passage of every text is
    searched. A candidate counts if the document holds at least 80% of the
    item's five-word runs, and at least 40% of those of the question and of the
    answer by themselves. The index of at most ``items_per_index`` items is sent
    to the tasks; more items are searched in several passes over the documents.

    Null and empty texts hold nothing, and items without words are never found;
    one of fewer than five words is found only where it is the whole text;
    repeated items or documents give repeated rows. A null id stays null.
    """
    spark = documents.sparkSession
    items = items.select(items["item_id"].cast("long").alias("item_id"), items["text"].cast("string").alias("text"))
    passes = -(-items.count() // items_per_index) or 1
    texts = id_and_text(documents)
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        index = spark.sparkContext.broadcast(ItemIndex([(r["item_id"], r["text"] or "") for r in part.collect()]))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id.as_py(), *leak) for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                        for leak in index.value.leaks(text.as_py())]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)

        schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("overlap", pa.float64()),
                            ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
        one = texts.mapInArrow(run, "doc_id long, item_id long, overlap double, question_overlap double, "
                                    "answer_overlap double")
        found = one if found is None else found.union(one)
    return found


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that hold a test item; all columns as they were."""
    leaking = benchmark_leaks(documents, items).select("doc_id").distinct()
    return documents.join(leaking, documents["doc_id"].cast("long").eqNullSafe(leaking["doc_id"]), "left_anti")
