"""Exact duplicates against plain grouping, through all three combining stages."""

import random
import re
from hashlib import sha256

import pytest

from slidewise.llm import exact_duplicates
from slidewise.llm.exact_duplicates import exact_duplicate_groups


def plain_groups(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    return sorted((str(doc_id), *_group(groups[key], key)) for key, doc_id in (
        (re.sub("[\x20\x09-\x0D]", "", text or ""), doc_id) for doc_id, text in rows))


def _group(members, key):
    _, missing, doc_id = min(members)
    return str(None if missing else doc_id), len(members), sha256(key.encode()).hexdigest()


def found(documents):
    rows = exact_duplicate_groups(documents).collect()
    return sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in rows), rows


def test_groups_equal_plain_ones(documents):
    rows = [(1, "a b"), (2, "ab"), (3, " a\tb\n"), (4, None), (5, ""), (6, " "), (7, "A b"), (8, "a b"), (9, "ab "),
            (10, "é" * 5000), (11, "é" * 9), (None, "lost"), (None, "lost"), (12, "lost"), (13, "x"), (13, "x")]
    got, all_rows = found(documents(*rows))
    assert got == plain_groups(rows)
    assert sum(r.kept for r in all_rows) == len({r.text_sha256 for r in all_rows})
    assert all(r.keep_id == r.doc_id for r in all_rows if r.kept)
    assert exact_duplicate_groups(documents()).count() == 0


@pytest.mark.parametrize("chunk", [1, 200])
def test_much_copied_texts_are_spread_and_found_again(documents, monkeypatch, chunk):
    monkeypatch.setattr(exact_duplicates, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(exact_duplicates, "FREQUENT_FROM", 3)
    rnd = random.Random(1)
    rows = [(k, rnd.choice(["hot", "h o t", "hot  ", "hot", f"text {rnd.randrange(40)}"])) for k in range(400)]
    assert found(documents(*rows).repartition(7))[0] == plain_groups(rows)


def test_texts_with_one_digest_stay_apart(documents, monkeypatch):
    class Same:
        def digest(self):
            return b"same"

    monkeypatch.setattr(exact_duplicates, "sha256", lambda text: Same())
    monkeypatch.setattr(exact_duplicates, "FREQUENT_FROM", 1)
    rows = exact_duplicate_groups(documents((1, "a"), (2, "b"), (3, "a"), (4, "b"), (5, "c")).repartition(3)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in rows) == [(1, 1, 2), (2, 2, 2), (3, 1, 2), (4, 2, 2), (5, 5, 1)]
