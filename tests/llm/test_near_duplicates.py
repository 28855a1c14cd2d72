import random

import pytest
from xxhash import xxh64_intdigest

from slidewise.llm.bktree import BKTree
from slidewise.llm.components import connected_components
from slidewise.llm.simhash import (linked_fingerprints, near_duplicate_groups, shard_masks, simhash,
                                   without_near_duplicates)


def brute_groups(values, near):
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if near(a, b) and group[a] != group[b]:
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_fingerprint_follows_its_definition():
    words = "one Two three TWO three four".lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(4)]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 2)
    assert simhash(b"one Two\tthree\n TWO three  four") == want
    assert simhash(b" \n ") == 0
    assert simhash(b"two WORDS") == xxh64_intdigest(b"two words", 42)


def test_tree_search_equals_comparing_with_all():
    rnd = random.Random(1)
    values = [rnd.getrandbits(12) for _ in range(400)]
    tree = BKTree(values)
    for value in values[:50]:
        assert sorted(tree.within(value, 3)) == sorted({v for v in values if (v ^ value).bit_count() <= 3})


@pytest.mark.parametrize("count", [10, 10 ** 9, 10 ** 14])
def test_near_fingerprints_agree_under_a_mask(count):
    rnd = random.Random(2)
    masks = shard_masks(count)
    for _ in range(300):
        change = sum(1 << bit for bit in rnd.sample(range(64), 3))
        assert any(change & mask & (1 << 64) - 1 == 0 for mask in masks)


def test_links_join_what_lies_near(spark):
    rnd = random.Random(3)
    centre = rnd.getrandbits(63)
    values = {centre ^ sum(1 << rnd.randrange(62) for _ in range(rnd.randint(0, 6))) for _ in range(150)}
    values |= {-rnd.getrandbits(62) for _ in range(50)}
    links = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), tree_size=16)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    want = brute_groups(sorted(values), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {v: found.get(v, v) for v in values} == want


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id a", "id + 1 b").union(spark.sql("select 900L, 901L union all select null, 3L"))
    found = dict(connected_components(links, "a", "b").collect())
    assert found == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}


def test_odd_rows(spark, documents):
    text = "a long enough text about nothing much, said once"
    rows = documents((5, text), (3, text), (3, text), (8, None), (9, ""), (None, text), (None, "no id at all here"))
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_groups(rows).collect())
    assert got == [(0, 0), (0, 3), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    kept = without_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 8]
    assert near_duplicate_groups(rows.where("false")).count() == 0
