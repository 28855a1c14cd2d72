"""Conversations without quotations: quoted passages are traced to the messages they come from.

Lines that start with ``>`` are quoted; the number of marks is their level.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewise.llm.common import stored
from slidewise.operators.ordered import with_order_stats

MARKS = r"^[ \t]*((?:>[ \t]?)*)"
RUN_WORDS, RUN_CHOICE = 5, 4
# Turns of a conversation that one task searches, as a power of two.
BLOCK_BITS = 20


def with_identity(messages: DataFrame) -> DataFrame:
    """Adds ``message``: the turn where it names one message of a conversation, else a hash of role and text."""
    shared = stored(messages.where("conv_id is not null and turn is not null").groupBy("conv_id", "turn").count()
                    .where("count > 1").select("conv_id", "turn", F.lit(True).alias("shared")), "shared_turns")
    unnamed = F.col("conv_id").isNull() | F.col("turn").isNull() | F.col("shared").isNotNull()
    return messages.join(shared, ["conv_id", "turn"], "left").withColumn(
        "message", F.when(unnamed, F.xxhash64("conv_id", "turn", "role", "text")).otherwise(F.col("turn"))).drop("shared")


def quoted_pieces(messages: DataFrame, with_runs: bool) -> DataFrame:
    """``conv_id, turn, message, lowest, level, of, piece``: hashes by which the text of each level can be recognised.

    Words are compared in lower case without punctuation. Every line gives a
    hash; ``of`` is their number and ``lowest`` the message's lowest quoted level.
    With ``with_runs`` the whole text gives one too, as do runs of ``RUN_WORDS``
    words across lines, for quotations that were wrapped anew or cut. Of every
    ``RUN_CHOICE`` neighbouring runs the one with the smallest hash is kept, so
    two texts that share ``RUN_WORDS + RUN_CHOICE - 1`` words share a piece.
    """
    def read(line: Column) -> Column:
        marks = F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", "")
        words = F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"[^\p{L}\p{N}]+", " ")
        return F.struct(F.length(marks).alias("level"), F.trim(words).alias("words"))

    def runs_of(items: str, length: int, join: Callable[[Column], Column]) -> Column:
        last = F.greatest(F.size(items) - length, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda at: join(F.slice(items, at + 1, F.lit(length))))

    key = ["conv_id", "turn", "message"]
    lines = messages.select(*key, F.transform(F.split("text", "\n"), read).alias("lines")).select(
        *key, F.filter("lines", lambda line: line["words"] != "").alias("lines"))
    key.append("lowest")
    levels = lines.select(*key[:-1], F.array_min(F.filter("lines.level", lambda level: level > 0)).alias("lowest"), "lines", F.explode(F.array_distinct("lines.level")).alias("level"))
    own = levels.select(*key, "level", F.filter("lines", lambda line: line["level"] == F.col("level"))["words"].alias("lines"))
    hashes = F.transform("lines", lambda line: F.xxhash64(line))
    if with_runs:
        words = own.select(*key, "level", "lines", F.split(F.array_join("lines", " "), " ").alias("words"))
        own = words.select(*key, "level", "lines", F.xxhash64(F.array_join("words", " ")).alias("whole"), runs_of(
            "words", RUN_WORDS, lambda run: F.xxhash64(F.array_join(run, " "))).alias("runs"))
        hashes = F.concat(F.array("whole"), hashes, runs_of("runs", RUN_CHOICE, F.array_min))
    pieces = own.select(*key, "level", F.array_distinct(hashes).alias("pieces"))
    return pieces.select(*key, "level", F.size("pieces").alias("of"), F.explode("pieces").alias("piece"))


def reply_links(pieces: DataFrame) -> DataFrame:
    """``conv_id, message, reply_to, verbatim``: the earlier message whose words a message quotes at its lowest level.

    Every quoted piece points to the latest earlier message that has it
    unquoted; the message with most pieces wins, then the latest. Pieces are laid in order
    of turns and searched in blocks, so a conversation or a phrase may hold any share of the rows.
    ``verbatim`` says whether that message has at least half of the pieces of the lowest level.
    """
    known = pieces.where("conv_id is not null and turn is not null")
    quoted = known.where("level > 0")
    # Quotations come before the texts of their own turn.
    sources = known.where("level = 0").groupBy("conv_id", "piece", "turn").agg(F.max("message").alias("message")).select(
        "conv_id", "piece", (2 * F.col("turn") + 1).alias("at"), F.struct("turn", "message").alias("source"))
    asked = quoted.select("conv_id", "piece", (2 * F.col("turn")).alias("at")).distinct()
    passed = with_order_stats(sources.unionByName(asked, allowMissingColumns=True), ["conv_id", "piece"], ["at"],
                              shift=BLOCK_BITS, max_before=("source", "latest"), nullable_groups=False)
    found = passed.where("source is null and latest is not null").select(
        "conv_id", "piece", F.expr("at div 2").alias("turn"), "latest")
    hits = quoted.join(found, ["conv_id", "piece", "turn"]).groupBy(
        "conv_id", "message", "lowest", "level", "of", "latest").count()
    return hits.groupBy("conv_id", "message").agg(F.max(F.struct(
        (-F.col("level")).alias("nearest"), "count", "latest", "lowest", "of")).alias("best")).select(
        "conv_id", "message", F.col("best.latest.message").alias("reply_to"),
        ((F.col("best.lowest") == -F.col("best.nearest")) & (2 * F.col("best.count") >= F.col("best.of"))).alias("verbatim"))


def replies(messages: DataFrame) -> DataFrame:
    """``conv_id, message, reply_to``: most quotations keep their lines, so only the others are searched for by runs of words."""
    by_line = reply_links(stored(quoted_pieces(messages, with_runs=False), "quoted_lines"))
    verbatim = stored(by_line.where("verbatim").drop("verbatim"), "verbatim_replies")
    open_ones = stored(messages.where(F.col("conv_id").isNotNull() & F.col("turn").isNotNull() & F.col("text").rlike(
        r"(?m)^[ \t]*>.*[\p{L}\p{N}]")).join(verbatim, ["conv_id", "message"], "left_anti").select("conv_id").distinct(), "open_replies")
    if open_ones.isEmpty():
        return verbatim
    pieces = stored(quoted_pieces(messages.join(open_ones, "conv_id", "left_semi"), with_runs=True), "quoted_runs")
    return verbatim.unionByName(reply_links(pieces).drop("verbatim").join(verbatim, ["conv_id", "message"], "left_anti"))


def thread_starts(links: DataFrame) -> DataFrame:
    """``conv_id, message, thread``: the message at the start of each reply's chain; every round doubles the steps taken."""
    heads = stored(links.select("conv_id", "message", F.col("reply_to").alias("thread")), "threads")
    while True:
        above = heads.select("conv_id", F.col("message").alias("thread"), F.col("thread").alias("higher"))
        moved = stored(heads.join(above, ["conv_id", "thread"], "left").select(
            "conv_id", "message", F.coalesce("higher", "thread").alias("thread"), F.col("higher").isNotNull().alias("moved")),
            "threads")
        heads = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return heads


def conversations_without_quotes(messages: DataFrame) -> DataFrame:
    """``conv_id, thread, turn, reply_to, role, text, message``: messages in reply order without what they quote.

    Ordered by ``thread`` and ``turn`` a conversation reads from each opening
    message through its replies; a message that quotes nothing known opens a
    thread. ``thread`` and ``reply_to`` name a ``message``: its turn, or a hash
    where several messages share the turn or conv_id or turn is null. Null
    texts read as empty. Only fully equal rows count once; null conv_id or turn
    values match nothing and open threads of their own.
    """
    once = stored(with_identity(stored(messages.select(
        messages["conv_id"].cast("long").alias("conv_id"), messages["turn"].cast("long").alias("turn"),
        messages["role"].cast("string").alias("role"),
        F.coalesce(messages["text"].cast("string"), F.lit("")).alias("text")).distinct(), "distinct_messages")), "messages")
    links = stored(replies(once), "reply_links")
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~line.rlike(r"^[ \t]*>")), "\n")
    return (once.join(links, ["conv_id", "message"], "left").join(thread_starts(links), ["conv_id", "message"], "left")
            .select("conv_id", F.coalesce("thread", "message").alias("thread"), "turn", "reply_to", "role",
                    F.trim(own, F.lit("\n ")).alias("text"), "message"))
