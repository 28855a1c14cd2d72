"""Operators on single texts against plain definitions, round trips and held-out rows; all texts are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from slidewise.llm import (byte_bpe, decontamination, line_crf, masked_lm, personal_data, quoted_replies,
                           repeated_text, secret_scan)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = ["", "  \n\n x", "a b 　", "x" * 3000 + "'s", "½²٣ १२ Ⅷ", "\x1c\x1d a", "😀😀 \t\tb ", "don't I'LL we're", "ab" * 4000,
             "Überraschung ñandú 東京 один"]


@pytest.fixture(scope="module")
def coder():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.BytePairCoder(byte_bpe.read_ranks(path))


def words(rnd, n):
    return [rnd.choice(["the", "of"]) if rnd.random() < 0.3 else "".join(rnd.choices("abcdefgh", k=5)) for _ in range(n)]


def test_tokens_equal_the_public_library(coder, documents):
    own = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                            mergeable_ranks={entry: rank for rank, entry in enumerate(coder.vocabulary)})
    assert [coder.encode(text) for text in ODD_TEXTS] == [own.encode_ordinary(text) for text in ODD_TEXTS]
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(documents((1, None), *enumerate(ODD_TEXTS)), coder), coder)
    assert sorted(bytes(r.decoded) for r in rows.collect()) == sorted([b"", *(t.encode() for t in ODD_TEXTS)])


def test_perfect_hash_finds_its_keys_only():
    keys = [str(i).encode() for i in range(2000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.slots) == list(range(2000))
    assert [table.get(k) for k in keys] == list(range(2000)) and table.get(b"other") == -1


def test_removed_passages_equal_a_plain_search(documents):
    rnd = random.Random(4)
    shared, texts = [words(rnd, 20) for _ in range(3)], []
    for _ in range(40):
        texts.append(words(rnd, rnd.randint(0, 30)) + rnd.choice([*shared, []]) + words(rnd, 5) + rnd.choice([*shared, []]))
    rows = [(i * 7 % 41, " \n".join(t)) for i, t in enumerate(texts)] + [(50, None), (51, ""), (None, " ".join(shared[0]))]
    first, want = {}, []
    for doc_id, text in sorted(rows, key=lambda r: r[0] if r[0] is not None else 99):
        own = (text or "").split()
        gone = set()
        for i in range(len(own) - 12):
            if first.setdefault(tuple(own[i:i + 13]), doc_id) != doc_id:
                gone |= set(range(i, i + 13))
        want.append((doc_id or 0, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    got = repeated_text.without_repeated_text(documents(*rows), group_size=100).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in got) == sorted(want)


def test_leaked_items_are_found_and_clean_texts_left(spark, documents):
    rnd = random.Random(5)
    items = [(i, " ".join(words(rnd, rnd.randint(12, 150))) + ". " + " ".join(words(rnd, 9))) for i in range(30)]
    texts = [(i, " ".join(words(rnd, 150)) + (f" {items[i][1].upper()} " if i % 2 else " ") + " ".join(words(rnd, 90)))
             for i in range(30)] + [(90, None), (91, "")]
    bench = spark.createDataFrame([*items, (77, None), (78, "")], "item_id long, text string")
    for per_index in (1000, 9):
        found = decontamination.benchmark_leaks(documents(*texts), bench, items_per_index=per_index).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(1, 30, 2)]
    assert decontamination.without_leaks(documents(*texts), bench).count() == 17


def test_search_finds_all_pieces_above_the_threshold():
    rnd = random.Random(6)
    index = decontamination.ItemIndex([(i, " ".join(rnd.choices("abcdefghij", k=12))) for i in range(200)])
    for _ in range(30):
        terms = set(rnd.sample(range(len(index.postings)), 40))
        scores = {}
        for term in terms:
            for piece, score in zip(index.postings[term].pieces, index.postings[term].scores):
                scores[piece] = scores.get(piece, 0) + score
        assert sorted(index.search(terms, 0.5)) == sorted(p for p, s in scores.items() if s >= 0.5 - 1e-9)


def test_personal_data_equals_the_plain_patterns(documents):
    texts = ["mail a.b@c.de_f@g.h.i and x@y", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111-1111 1111, 4111111111111112",
             "call +1 (555) 555-0100. +12", "IBAN GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32", "", None,
             "1 " * 3000, "é" * 9 + "4111111111111111"]
    got = {r.doc_id: [(f.kind, f.value) for f in r.findings]
           for r in personal_data.personal_data(documents(*enumerate(texts))).collect()}
    assert got == {0: [("email", "a.b@c.de"), ("email", "_f@g.h.i")], 1: [("ip", "1.2.3.4"), ("ip", "5.6.7.8")], 2: [],
                   3: [("phone", "+1 (555) 555-0100")], 4: [("iban", "GB82 WEST 1234 5698 7654 32")], 5: [], 6: [], 7: [],
                   8: [("card", "4111111111111111")]} | {2: got[2]}
    assert re.sub(r"\D", "", "".join(v for _, v in got[2])) in ("", "4111111111111111")


def test_quality_on_held_out_texts(documents, spark):
    rnd = random.Random(8)
    def text(good):
        lines = [" ".join(words(rnd, 12)) for _ in range(rnd.randint(1, 6))]
        return "\n".join(lines if good else [line.replace(" ", "%%% ") for line in lines])
    rows = [(i, text(i % 2)) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    field = line_crf.train_line_field(documents(*rows), labels)
    scores = dict(line_crf.score_documents(documents(*rows, (998, None), (999, "")), field).collect())
    assert np.mean([(scores[i] >= 0.5) == bool(i % 2) for i in range(200, 400)]) > 0.95
    assert scores[998] == scores[999] and 0 <= scores[998] <= 1
    nothing = line_crf.train_line_field(documents(*rows), labels.where("false"))
    assert line_crf.score_documents(documents((1, "a\nb")), nothing).first().score == pytest.approx(0.5)


def test_marginals_equal_the_sum_over_all_labellings():
    rnd = np.random.default_rng(1)
    scores, moves = rnd.normal(size=4), rnd.normal(size=(2, 2))
    total, good = 0.0, np.zeros(4)
    for bits in range(16):
        y = [bits >> i & 1 for i in range(4)]
        weight = np.exp(sum(s for s, label in zip(scores, y) if label) + sum(moves[a, b] for a, b in zip(y, y[1:])))
        total, good = total + weight, good + weight * np.array(y)
    assert line_crf.forward_backward(scores, np.array([4]), moves)[0] == pytest.approx(good / total)


def test_network_slope_and_fit(documents):
    rnd = np.random.default_rng(2)
    vocabulary = masked_lm.Vocabulary(masked_lm.Words([b"a b"]).keys(), np.array([9, 7]))
    network = masked_lm.WindowNetwork(rnd.normal(0, 0.3, (len(vocabulary) + 1, masked_lm.WindowNetwork.WIDTH)))
    ids, places, _, _ = masked_lm.sequence([b"a b a b c", b"", b"b, A"], vocabulary)
    slope = np.zeros_like(network.weights)

    def learn(rows, columns, values):
        slope[rows, columns] += values

    network.log_probabilities(ids, places, learn)
    for at in [*zip(*np.nonzero(slope))][::15]:
        moved = network.weights.copy()
        moved[at] += 1e-4
        change = masked_lm.WindowNetwork(moved).log_probabilities(ids, places).sum() - network.log_probabilities(ids, places).sum()
        assert change / 1e-4 == pytest.approx(slope[at], rel=0.05, abs=1e-3)
    every = np.full(5 * len(vocabulary), len(vocabulary))
    every[2::5] = np.arange(len(vocabulary))
    assert np.exp(network.log_probabilities(every, np.arange(2, len(every), 5))).sum() == pytest.approx(1)
    rows = documents(*[(i, "red green blue " * 60) for i in range(40)], (98, "blue red blue green green red " * 20), (99, None))
    scores = {r.doc_id: r for r in masked_lm.score_documents(rows, *masked_lm.train_network(rows)).collect()}
    assert scores[0].per_word > scores[98].per_word and scores[99].n_words == 0 and scores[99].per_word is None


def test_repeated_words_are_looked_up_once(monkeypatch):
    looked_up, search = [], np.searchsorted
    vocabulary = masked_lm.Vocabulary(masked_lm.Words([b"red green"]).keys(), np.array([9, 7]))
    keys = masked_lm.Words([b"red blue green red " * 50]).keys()
    monkeypatch.setattr(np, "searchsorted", lambda known, wanted: looked_up.append(len(wanted)) or search(known, wanted))
    red, green = masked_lm.BYTES, masked_lm.BYTES + 1
    assert vocabulary.find(keys).tolist() == [red, -1, green, red] * 50 and looked_up == [3]


def test_tokens_score_alike_alone_and_together(monkeypatch):
    rnd = np.random.default_rng(4)
    weights = rnd.normal(0, 0.3, (601, masked_lm.WindowNetwork.WIDTH))
    ids = np.concatenate([[600, 600], (600 * rnd.random(3000) ** 4).astype(int), [600, 600]])
    results = []
    for long_run in (1, 30, 10_000):
        monkeypatch.setattr(masked_lm, "LONG_RUN", long_run)
        slope = np.zeros_like(weights)

        def learn(rows, columns, values):
            assert len(set(rows.tolist())) == len(rows)
            slope[rows, columns] += values

        results.append((masked_lm.WindowNetwork(weights).log_probabilities(ids, np.arange(2, 3002), learn), slope))
    for scores, slope in results[1:]:
        assert scores == pytest.approx(results[0][0]) and slope == pytest.approx(results[0][1], abs=1e-9)


def test_every_word_counts_in_the_likelihood(documents):
    frequent = [f"uncommonly-long-word-{i}" for i in range(600)]
    rows = documents(*[(i, " ".join(frequent)) for i in range(6)], (10, "see extraordinary things"), (11, "see extraordinury things"),
                     (12, f"see {frequent[0]} things"), (13, f"see {frequent[1]} things"))
    vocabulary, network = masked_lm.train_network(rows)
    assert (vocabulary.find(masked_lm.Words([" ".join(frequent).encode()]).keys()) >= 0).all()
    scores = {r.doc_id: r for r in masked_lm.score_documents(rows, vocabulary, network).collect()}
    assert len({scores[i].log_likelihood for i in (10, 11, 12, 13)}) == 4 and {scores[i].n_words for i in (10, 11, 12, 13)} == {3}


def test_secrets_are_redacted(documents):
    # Invented keys.
    key = hashlib.sha256(b"made up").hexdigest()[:40]
    rows = documents(*[(i, f'the configuration says token = "{hashlib.sha256(bytes([i])).hexdigest()[:40]}" here') for i in range(40)],
                     (70, f'é first token = "{key}" then token = "{key}" end'), (71, "an extraordinarilylongwordwithoutmeaning"),
                     (72, None), (73, "card 4111111111111111"))
    clean = {r.doc_id: r for r in secret_scan.redact(rows, secret_scan.train_scanner(rows)).collect()}
    assert clean[70].text == 'é first token = "[SECRET]" then token = "[SECRET]" end'
    assert clean[70].n_chars == len(clean[70].text)
    assert [clean[i].text for i in (71, 72, 73)] == [r.text for r in rows.where("doc_id > 70").orderBy("doc_id").collect()]


def test_replies_follow_their_quotes(spark):
    rows = [(1, 0, "user", "How are you?\nI am here."), (1, 1, "bot", "> how are YOU\nFine."), (1, 2, "user", "Something new"),
            (1, 3, "user", ">> How are you?\n> Fine.\nGood to hear."), (1, 4, "bot", "> unknown words\nno thread"),
            (2, 0, "user", None), (2, 0, "user", None), (None, None, "user", "> Fine.")]
    got = quoted_replies.conversations_without_quotes(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).where("conv_id = 1")
    assert [tuple(r)[1:4] + (r.text,) for r in got.orderBy("thread", "turn").collect()] == [
        (0, 0, None, "How are you?\nI am here."), (0, 1, 0, "Fine."), (0, 3, 1, "Good to hear."),
        (2, 2, None, "Something new"), (4, 4, None, "no thread")]
