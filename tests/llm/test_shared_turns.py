"""Messages that share a turn, or have no conversation, all stay."""

from slidewise.llm.quoted_replies import conversations_without_quotes


def test_only_equal_rows_are_removed(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "user", "First question"), (1, 0, "user", "Second question"), (1, 0, "user", "Second question"),
            (1, 1, "bot", "> Second question\nIts answer"), (None, 0, "user", "Alone"), (None, 0, "user", "Also alone")]
    got = {r.text: r for r in conversations_without_quotes(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert sorted(got) == ["Alone", "Also alone", "First question", "Its answer", "Second question"]
    assert got["Its answer"].reply_to == got["Its answer"].thread == got["Second question"].message
    assert len({r.thread for r in got.values()}) == 4
