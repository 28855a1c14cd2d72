"""Quotations that a mail program wrapped anew, cut or repeated still lead to the message they come from."""

import random

from slidewise.llm import quoted_replies


def links(spark, rows):
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return {(r.conv_id, r.turn): r.reply_to for r in quoted_replies.conversations_without_quotes(messages).collect()}


def wrapped(words, width):
    return [" ".join(words[at:at + width]) for at in range(0, len(words), width)]


def test_quotations_wrapped_at_other_places(spark):
    # Chat turns made up for the test.
    rnd = random.Random(3)
    rows, want = [], {}
    for conv in range(20):
        texts = [["".join(rnd.choices("abcdef", k=5)) for _ in range(rnd.randrange(8, 40))] for _ in range(6)]
        for turn, text in enumerate(texts):
            lines = wrapped(text, 7)
            want[conv, turn] = rnd.randrange(turn) if turn else None
            if turn:
                source = texts[want[conv, turn]]
                cut = rnd.randrange(len(source) - 7)
                lines = ["> " + line for line in wrapped(source[cut:], rnd.choice([3, 5, 11]))] + lines
            rows.append((conv, turn, "user", "\n".join(lines)))
    assert links(spark, rows) == want


def test_repeated_lines_lead_to_the_latest_message_before(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "user", "Thanks"), (1, 1, "user", "Something else"), (1, 2, "user", "Thanks"),
            (1, 3, "user", "> Thanks\nWelcome"), (1, 4, "user", "Thanks"), (1, 5, "user", "> > Thanks\n> Welcome\nSure"),
            (2, 0, "user", "> Thanks\nThanks"), (2, 1, "user", ">\n> ...\n"), (None, 0, "user", "> Thanks"),
            (2, None, "user", "> Thanks\nNo turn"), (2, 7, None, None)]
    assert links(spark, rows) == {(1, 0): None, (1, 1): None, (1, 2): None, (1, 3): 2, (1, 4): None, (1, 5): 3,
                                  (2, 0): None, (2, 1): None, (None, 0): None, (2, None): None, (2, 7): None}
