"""Fingerprints of made-up texts: equality, likeness after edits, and the places of edits."""

import random

import pytest
from pyspark.sql import functions as F

from slidewise.llm import merkle


def compare(spark, *pairs):
    trees = spark.createDataFrame(list(pairs), "a string, b string").select(
        *[merkle.merkle_tree(F.col(name)).alias(name) for name in "ab"])
    prints = trees.select(*[merkle.fingerprint(F.col(name)).alias(f"{name}_print") for name in "ab"],
                          merkle.changed_paragraphs(F.col("a"), F.col("b")).alias("places"))
    rows = prints.select("*", merkle.likeness(F.col("a_print"), F.col("b_print")).alias("likeness")).collect()
    return [(row.a_print == row.b_print, row.likeness, [tuple(place) for place in row.places]) for row in rows]


def test_trees_locate_edits(spark):
    text = "one line\nsecond line\n\nnew part\nits end\n"
    cases = {
        text: [],
        text.replace("new", "old"): [(0, 1, 0), (1, 1, 0)],
        text + "appended": [(1, 1, 2)],
        "inserted\n" + text: [(1, 0, 0)],
        text.replace("second line\n", ""): [(0, 0, 1)],
        text.replace("its end\n", "its end\nits end\n"): [(1, 1, 2)],
        text.replace("one line\nsecond line\n", "second line\none line\n"): [(0, 0, 0), (0, 0, 1), (1, 0, 0), (1, 0, 1)],
        text.replace("new part", "another section\n\nnew part"): [(1, 1, 0), (1, 1, 1)],
    }
    for (edited, want), (same, _, places) in zip(cases.items(), compare(spark, *[(text, edited) for edited in cases])):
        assert same == (edited == text)
        assert places == want, edited


def test_only_equal_texts_have_equal_fingerprints(spark):
    texts = ["", " ", "\n", "\n\n", "a", "a ", "a\n", "a \n", "a\n ", " a", "a  b", "a b", "a\nb", "a\n\nb", "a\n\n\nb", "b a"]
    got = compare(spark, *[(a, b) for a in texts for b in texts], (None, ""))
    assert [same for same, _, _ in got] == [a == b for a in texts for b in texts] + [True]
    assert got[0][1] == got[-1][1] == 1.0


def test_likeness_follows_the_shared_wording(spark):
    rnd = random.Random(3)

    def words(n):
        return ["".join(rnd.choices("abcdefghijk", k=6)) for _ in range(n)]

    pairs, want = [], []
    for size in (60, 300, 20_000):
        own, other = words(size), words(size)
        middle = size // 2
        for edited, share in ((["first", *own], 1.0), ([*own[:middle], "amid", *own[middle:]], 1.0),
                              (own[: 2 * size // 3] + other[: size // 3], 2 / 3), (other, 0.0), ([], 0.0)):
            pairs.append((" ".join(own), " ".join(edited)))
            want.append(share)
    got = [likeness for _, likeness, _ in compare(spark, *pairs)]
    assert got == pytest.approx(want, abs=0.16)
