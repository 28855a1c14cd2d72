"""Spelling variants against a comparison of all words with all others."""

import random
import re
from collections import Counter

import pytest

from slidewise.llm import spelling_variants as variants


def one_letter_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k:] == b[k + 1:] or a[k + 1:] == b[k:]


def plain_variants(counts):
    near = {w: [o for o in counts if one_letter_apart(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: o if o and counts[o] >= 10 * counts[w] else None for w, o in best.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("short_list", [1, 16])
def test_variants_equal_comparing_all_words(documents, monkeypatch, short_list):
    monkeypatch.setattr(variants, "SHORT_LIST", short_list)
    rnd = random.Random(4)
    words = set()
    while len(words) < 350:
        word = "".join(rnd.choice(["on", "ti", "re", "a", "ß", "é", "s"]) for _ in range(rnd.randint(4, 7)))
        at = rnd.randrange(len(word))
        words |= {word, word[:at] + word[at + 1:], word[:at] + "t" + word[at:], word[:at] + "e" + word[at + 1:]}
    counts = {word: rnd.choice([2, 2, 3, 25, 300, 4000]) for word in sorted(words) if len(word) >= 7}
    text = " ".join(word for word, n in counts.items() for _ in range(n))
    got = {r.word: tuple(r)[1:] for r in variants.spelling_variants(documents((1, text), (2, None), (3, ""))).collect()}
    want = plain_variants(counts)
    assert got == want
    assert sum(row[1] != row[0] for row in want.values() if row[0]) > 3, "some words have forms with forms"


def test_words_are_counted_over_all_texts(documents, monkeypatch):
    monkeypatch.setattr(variants, "COUNTED_WORDS", 2)
    texts = ["Straße STRAßE x9y ÉTÉ été", "straße-x", None, "x" * 100_000, "été"]
    got = {r.word: r.n for r in variants.word_counts(documents(*enumerate(texts), (0, texts[0]))).collect()}
    want = Counter()
    for text in [*texts, texts[0]]:
        want.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    assert got == want
    assert variants.spelling_variants(documents()).count() == 0


def test_near_words_share_a_list(monkeypatch):
    rnd = random.Random(2)

    class Half(variants.GramDictionary):
        def __init__(self):
            self.known = {}

        def frequent(self, gram):
            return self.known.setdefault(gram, rnd.random() < 0.7)

    index = Half()
    for _ in range(3000):
        word = bytes(rnd.choice(b"abc") for _ in range(rnd.randint(7, 12)))
        at = rnd.randrange(len(word) + 1)
        other = word[:at] + rnd.choice([b"", b"z"]) + word[at + rnd.randint(0, 1):]
        if other != word:
            assert index.lists(word) & index.lists(other)
