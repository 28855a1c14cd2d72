"""Conversation repair against a search through all edits; the damaged messages are made up for these tests."""

import random
from hashlib import sha256

import pytest

from slidewise.llm import conversation_repair as repair

FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def plain_repair(rows):
    """Least (cost, audit) with the messages left, keeping whole audits for every message and state."""
    best = {q: (0, "", ()) if q in (0, 3) else (999, "", ()) for q in range(4)}
    best = inserted(best)
    for role, text, fault in reversed(rows):
        now = {}
        for q in range(4):
            options = [step(best[q], 4, "D")]
            if fault not in "bd":
                extra = 3 * (fault == "t")
                if role[:1] in FOLLOWS[q]:
                    options.append(step(best[FOLLOWS[q][role[:1]]], extra, "K", f"{role}:{text}"))
                options += [step(best[FOLLOWS[q][new[0]]], 3 + extra, "R", f"{new}:{text}")
                            for new in ("user", "assistant") if new[0] in FOLLOWS[q]]
            now[q] = min(options)
        best = inserted(now)
    return best[0]


def step(after, cost, letter, *line):
    return after[0] + cost, letter + after[1], (*line, *after[2])


def inserted(best):
    for _ in range(4):
        best = {q: min([best[q]] + [step(best[FOLLOWS[q][new[0]]], 3, "I", f"{new}:") for new in ("user", "assistant")
                                    if new[0] in FOLLOWS[q]]) for q in best}
    return best


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        out.append((role, text, "b" if not bare else "d" if (role, text) in seen else "." if bare[-1] in ".!?" else "t"))
        seen.add((role, text))
    return out


@pytest.fixture(scope="module")
def conversations():
    rnd = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "cut off", "end. ", "", " \n", *[f"Line {k}." for k in range(9)]]
    made = {c: [(rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rnd.choice(texts))
                for _ in range(rnd.choice([1, 2, 5, 9]))] for c in range(250)}
    made[250] = [(("user", "assistant")[k % 7 % 2], f"Message {k % 900}.") for k in range(2000)]
    return made


def test_repairs_equal_a_full_search(spark, conversations, monkeypatch):
    monkeypatch.setattr(repair, "PLANNED_TOGETHER", 300)
    rows = [(c, 2 * k, role, text, "x", 1) for c, made in conversations.items() for k, (role, text) in enumerate(made)]
    random.Random(1).shuffle(rows)
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string, step int")
    got = {r.conv_id: r for r in repair.repair_report(messages.repartition(5)).collect()}
    assert got.keys() == conversations.keys()
    for c, made in conversations.items():
        known = faults(made)
        kinds = [fault for *_, fault in known]
        cost, audit, lines = plain_repair(known)
        pairs = [a[0][:1].ljust(1) + b[0][:1].ljust(1) for a, b in zip(made, made[1:])]
        assert tuple(got[c])[1:] == (
            len(made) - 1, kinds.count("b"), kinds.count("d"), kinds.count("t"),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def test_odd_rows_have_a_defined_repair(spark):
    rows = [(1, None, "user", "Hi."), (1, None, "assistant", "Hello."), (1, 5, None, None), (None, 1, "user", "Lost?"),
            (None, 1, "user", "Lost?"), (2, 1, "user", None)]
    report, repaired = repair.repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in report.collect()} == {
        1: (0, 1, 0, 10, "IKKDI"), None: (0, 0, 1, 7, "KDI"), 2: (0, 1, 0, 4, "D")}
    assert {r.conv_id for r in repaired.collect()} == {1, None}
    assert repair.repair_report(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
