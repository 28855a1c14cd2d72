"""Copies of test items that other words interrupt; all texts are made up."""

import random

from slidewise.llm.decontamination import ItemIndex, shingles


def test_every_copy_with_enough_runs_is_found():
    rnd = random.Random(3)
    common = [f"c{k}" for k in range(30)]
    items = [(k, [rnd.choice(common) if rnd.random() < 0.4 else f"w{k}x{n}" for n in range(rnd.choice([6, 9, 14, 24, 60, 200]))])
             for k in range(120)]
    index = ItemIndex([(k, " ".join(words)) for k, words in items])
    tried = 0
    for k, words in items:
        for _ in range(12):
            copy = list(words)
            for _ in range(rnd.randint(0, 1 + len(words) // 20)):
                at = rnd.randint(0, len(copy))
                if rnd.random() < 0.6:
                    copy[at:at] = [f"other{rnd.random()}" for _ in range(rnd.choice([1, 10, 60, 300]))]
                else:
                    copy[at:at + 1] = []
            text = [f"before{n}" for n in range(rnd.randint(0, 90))] + copy + ["after"] * rnd.randint(0, 90)
            question, answer = index.parts[k][1:]
            own = shingles(text)
            shared = [len(part & own) / max(1, len(part)) for part in (question, answer)]
            if len((question | answer) & own) >= 0.8 * len(question | answer) and min(shared) >= 0.4:
                tried += 1
                assert k in {leak[0] for leak in index.leaks(" ".join(text))}
    assert tried > 500


def test_texts_that_share_only_common_words_are_left_alone():
    index = ItemIndex([(1, " ".join(f"a{n}" for n in range(60)))])
    assert index.leaks(" ".join(f"a{n}" for n in range(20))) == []
    assert index.leaks("") == [] and index.leaks("a1") == []
