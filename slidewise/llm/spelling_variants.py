"""Groups spelling variants: every word is led to a much more frequent word that one letter's change makes of it.

Near words are found through an index of variable-length grams:

* The gram dictionary holds the beginnings and endings that more than
  ``SHORT_LIST`` words share. A gram in it is extended letter by letter until
  the words that have it are few, so its list is short.
* One edit affects only the grams that reach over its place. For each place of
  a word this gives the grams that every near word must share: if a short list
  is among them, that one is enough; otherwise all their lists are merged, that
  is, the word is looked up by everything left and right of the edit.
* Two words found in one list are then compared letter by letter.

A short list holds at most ``SHORT_LIST`` words, and a merged one only words
that differ in one letter, so no list grows with the vocabulary.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from slidewise.llm.common import id_and_text, stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
SHORT_LIST = 16
SHORTEST_GRAM = 3
# The dictionary is a bit map of hashed grams. Two grams that share a bit only count as more frequent than they are.
DICTIONARY_BITS = 1 << 25
_PAGE_BITS = 1 << 16
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n``: how often every run of Latin letters occurs in the texts, A-Z read as a-z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch["text"]:
                counts.update(WORD.findall(text.as_py().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    texts = id_and_text(documents, as_bytes=True).select("text")
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _beginnings(word: bytes) -> Iterator[bytes]:
    return (b"<" + word[:size] for size in range(SHORTEST_GRAM, len(word) + 1))


def _endings(word: bytes) -> Iterator[bytes]:
    return (b">" + word[-size:] for size in range(SHORTEST_GRAM, len(word) + 1))


def _fixed_width(word: str) -> bytes:
    """One byte per letter, so that places are the same in text and bytes."""
    return word.encode("latin-1")


class GramDictionary:
    """The grams that more than ``SHORT_LIST`` words begin or end with."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits.tobytes()

    def frequent(self, gram: bytes) -> bool:
        at = xxh3_64_intdigest(gram) % DICTIONARY_BITS
        return bool(self.bits[at >> 3] >> (at & 7) & 1)

    def lists(self, word: bytes) -> set[bytes]:
        """The lists under which the word and all its near words are found: one for every place of an edit.

        The choice for a place depends only on the letters before and after it,
        which near words share, so that both choose the same list.
        """
        size = len(word)
        begin = next((gram for gram in _beginnings(word) if not self.frequent(gram)), None)
        end = next((gram for gram in _endings(word) if not self.frequent(gram)), None)
        begins = len(begin) - 1 if begin else size + 1
        ends = len(end) - 1 if end else size + 1
        out = {gram for gram in (begin, end) if gram}
        # A letter replaced or deleted at a place, then one inserted before it.
        out.update(word[:at] + b"*" + word[at + 1:] for at in range(max(0, size - ends), min(size, begins)))
        out.update(word[:at] + b"*" + word[at:] for at in range(max(0, size - ends + 1), min(size + 1, begins)))
        return out


def gram_dictionary(words: DataFrame) -> GramDictionary:
    """Counts the beginnings and endings of all words; only the bit map, whose size is fixed, reaches the driver."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [xxh3_64_intdigest(gram) % DICTIONARY_BITS for word in map(_fixed_width, batch["word"].to_pylist())
                      for ways in (_beginnings(word), _endings(word)) for gram in ways]
            bits, counts = np.unique(np.array(hashes, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(bits), pa.array(counts)], names=["bit", "n"])

    def page(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        bits = np.zeros(_PAGE_BITS, np.uint8)
        bits[rows["bit"].to_numpy() % _PAGE_BITS] = 1
        return pa.table({"page": [key[0].as_py()], "bits": [np.packbits(bits, bitorder="little").tobytes()]},
                        pa.schema([("page", pa.int64()), ("bits", pa.binary())]))

    counts = words.select("word").mapInArrow(grams, "bit long, n long").groupBy("bit").agg(F.sum("n").alias("n"))
    pages = counts.where(F.col("n") > SHORT_LIST).select("bit", F.expr(f"bit div {_PAGE_BITS}").alias("page")).groupBy(
        "page").applyInArrow(page, "page long, bits binary")
    bits = np.zeros((DICTIONARY_BITS // _PAGE_BITS, _PAGE_BITS // 8), np.uint8)
    for at, found in pages.collect():
        bits[at] = np.frombuffer(found, np.uint8)
    return GramDictionary(bits)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for every two words that one inserted, deleted or replaced letter sets apart."""
    dictionary = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = dictionary.value.lists
        for batch in batches:
            found = [[xxh3_64_intdigest(name) for name in lists(word)] for word in map(_fixed_width, batch["word"].to_pylist())]
            rows = np.repeat(np.arange(len(found)), [len(names) for names in found])
            keys = np.array([key for names in found for key in names], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch["word"].take(pa.array(rows)),
                                              batch["n"].take(pa.array(rows))], names=["list", "word", "n"])

    entries = words.select("word", "n").mapInArrow(index, "list long, word string, n long")
    others = entries.select("list", F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = entries.join(others, "list").where("word < other and abs(length(word) - length(other)) <= 1").where(
        F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n").distinct()
    both = F.explode(F.array(F.struct("word", "n", "other", "other_n"),
                             F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                      F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def last_forms(forms: DataFrame, most: int) -> DataFrame:
    """``word, root``: where the steps from word to form end. ``most`` is the largest n; every step multiplies n by ten."""
    steps = forms.select("word", F.col("form").alias("root"))
    longest = max(1.0, math.log10(max(most, 10)))
    for _ in range(math.ceil(math.log2(longest)) if longest > 1 else 0):
        steps = stored(steps, "spelling-variants")
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return steps


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of at least ``min_length`` letters and ``min_count`` uses.

    A word's form is its most frequent near word (the first in code-point order
    among equals), if that is at least ``ratio`` times (ten or more) as
    frequent; ``root`` follows the forms to the last one, and is the word itself
    without a form. Null and empty texts have no words, repeated rows count
    again, other columns are not looked at, and an empty table gives an empty
    result.
    """
    if ratio < 10:
        raise ValueError("ratio must be at least 10")
    words = stored(word_counts(documents).where((F.length("word") >= min_length) & (F.col("n") >= min_count)),
                   "spelling-variants")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("first"))
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("first.rank") >= F.col("n") * ratio, F.col("first")).alias("first"))
    found = stored(joined.select("word", "n", "n_near", F.col("first.other").alias("form"),
                                 (-F.col("first.rank")).alias("form_n")), "spelling-variants")
    roots = last_forms(found.where("form is not null"), words.agg(F.max("n")).first()[0] or 0)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    "n_near", "form_n")
