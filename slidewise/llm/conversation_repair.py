"""Repairs the structure of conversations at the least cost.

A repaired conversation runs ``user, assistant, user, assistant, ...``, after an
optional ``system`` message. Messages are kept, given another role, deleted or
inserted, and every conversation gets its cheapest list of edits; among equally
cheap ones that whose audit (a letter per edit) comes first in ASCII order.

The costs from every place in a conversation to its end are worked out first.
The cheapest edits then join the places to paths. Paths are ranked by their
first letter, then by 2, 4, 8, ... letters, through pointers that reach twice as
far each time; the pointers also read out the least path of any length in a few
steps, once for all conversations whose starts rank alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewise.llm.common import stored

DELETE, INSERT, RELABEL, FINISH = 4, 3, 3, 3
# What the repaired part can end in: nothing yet, a system, a user or an assistant message; and the next message's
# state by its role's first letter.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
TURN_TO = (USER, USER, ASSISTANT, USER)
# Messages whose conversations a task plans together; a longer conversation is planned by itself.
PLANNED_TOGETHER = 50_000


def with_faults(messages: DataFrame) -> DataFrame:
    """The messages in order, with ``place`` (rises over the whole table) and ``code``: the role's first letter and the fault.

    Faults are b(lank), d(uplicate of an earlier role and text), t(runcated: no
    ``.``, ``!`` or ``?`` at the end) or ``.`` for none; the first that holds
    counts. Messages are spread over tasks by ranges of (conv_id, turn), so that
    a long conversation takes several.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    whose = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise(".")
    order = ["conv_id", "turn", "role", "opening"]
    ordered = stored(rows.withColumn("opening", F.substring("text", 1, 64)).repartitionByRange(*order).sortWithinPartitions(
        *order, "text").select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("place"),
                               F.md5(F.concat_ws("\0", whose, "role", "text")).alias("same"), fault.alias("fault")),
        "conversation-repair")
    first = ordered.where("fault != 'b'").groupBy("same").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    found = ordered.join(first.where("n > 1").drop("n"), "same", "left")
    again = (F.col("fault") != "b") & (F.col("place") > F.col("first"))
    return found.select("conv_id", "turn", "role", "text", "place", F.concat(
        F.rpad(F.substring("role", 1, 1), 1, " "), F.when(again, "d").otherwise(F.col("fault"))).alias("code"))


def _plan(code: str, letter: np.ndarray, to: np.ndarray) -> int:
    """The least cost of one conversation; fills in the first cheapest edit of every (message, state) and where it leads.

    Two cheapest edits of one place never share a letter, so the smaller letter
    tells which of them starts the smaller audit.
    """
    cost = [0, INSERT * 2, INSERT, 0]
    at = len(code) * 2 - 4  # four states for each of the two-letter codes; the end has four more
    end = at + 4
    letters, targets = [0] * (end + 4), list(range(end + 4))
    letters[end + SYSTEM], targets[end + SYSTEM] = 73, end + USER
    letters[end + USER], targets[end + USER] = 73, end + ASSISTANT
    for row in range(len(code) - 2, -1, -2):
        role, fault = code[row], code[row + 1]
        stays = fault not in "bd"
        extra = FINISH if fault == "t" else 0
        best = []
        for state in range(4):
            options = [(DELETE + cost[state], 68, at + 4 + state)]
            if stays:
                after = FOLLOWS[state].get(role)
                if after is not None:
                    options.append((extra + cost[after], 75, at + 4 + after))
                options.append((RELABEL + extra + cost[TURN_TO[state]], 82, at + 4 + TURN_TO[state]))
            best.append(min(options))
        # An inserted message stays at the same row; two in a row come back to the state they left, so one is enough
        # between user and assistant, and the start may use what these came to.
        user = min(best[USER], (INSERT + best[ASSISTANT][0], 73, at + ASSISTANT))
        assistant = min(best[ASSISTANT], (INSERT + best[USER][0], 73, at + USER))
        insert_user = (INSERT + user[0], 73, at + USER)
        best = [min(best[NOTHING], insert_user), min(best[SYSTEM], insert_user), user, assistant]
        cost = [option[0] for option in best]
        for state, (_, name, target) in enumerate(best):
            letters[at + state], targets[at + state] = name, target
        at -= 4
    letter[:], to[:] = letters, targets
    return cost[NOTHING]


def _ranked_paths(letter: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The rank of every place's audit, and pointers that lead 1, 2, 4, ... edits on."""
    rank, reach = letter.astype(np.int64), [to]
    while letter[reach[-1]].any():
        _, rank = np.unique(rank * (len(letter) + 256) + rank[reach[-1]], return_inverse=True)
        reach.append(reach[-1][reach[-1]])
    return rank, reach


def _audit(start: int, letter: np.ndarray, reach: list[np.ndarray]) -> bytes:
    places = np.array([start])
    for pointers in reach:
        places = np.concatenate([places, pointers[places]])
    return letter[places].tobytes().rstrip(b"\0")


def plan_repairs(codes: list[str]) -> Iterator[tuple[int, bytes]]:
    """Cost and audit of the cheapest repair of every conversation, given as its messages' codes."""
    edges = np.concatenate([[0], np.cumsum([len(code) * 2 + 4 for code in codes])]).astype(np.int64)
    letter, to = np.zeros(edges[-1], np.uint8), np.zeros(edges[-1], np.int32)
    costs = []
    for code, a, b in zip(codes, edges, edges[1:]):
        costs.append(_plan(code, letter[a:b], to[a:b]))
        to[a:b] += a
    rank, reach = _ranked_paths(letter, to)
    read: dict[int, bytes] = {}
    for cost, start in zip(costs, edges.tolist()):
        if rank[start] not in read:
            read[rank[start]] = _audit(start, letter, reach)
        yield cost, read[rank[start]]


def _remaining(audit: bytes, places: list[int]) -> list[dict[str, object]]:
    """The messages after the edits: their place (none if inserted) and new role (none if kept)."""
    rows, out = iter(places), []
    left = len(audit) - audit.count(b"D")
    for edit in audit.decode():
        place = None if edit == "I" else next(rows)
        if edit != "D":
            out.append({"place": place, "role": None if edit == "K" else "user" if left % 2 == 0 else "assistant"})
            left -= 1
    return out


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, size = 0, 0
        lengths = batch["places"].value_lengths().to_pylist()
        for at, length in enumerate(lengths):
            size += length
            if size >= PLANNED_TOGETHER or at + 1 == len(lengths):
                yield _summary(batch.slice(start, at + 1 - start))
                start, size = at + 1, 0


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REMAINING = pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))


def _summary(batch: pa.RecordBatch) -> pa.RecordBatch:
    codes = batch["codes"].to_pylist()
    rows = []
    for code, turns, places, (cost, audit) in zip(codes, batch["turns"], batch["places"], plan_repairs(codes)):
        known = {turn for turn in turns.as_py() if turn is not None}
        roles, faults = code[::2], code[1::2]
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
        rows.append((max(known) - min(known) + 1 - len(known) if known else 0, faults.count("b"), faults.count("d"),
                     faults.count("t"), illegal, cost, audit.decode(), _remaining(audit, places.as_py())))
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [batch["conv_id"], *[pa.array(column, pa.int64()) for column in columns[:6]], pa.array(columns[6], pa.string()),
         pa.array(columns[7], _REMAINING)], names=["conv_id", *_COUNTS, "audit", "remaining"])


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation of ``messages`` (conv_id, turn, role, text), and the repaired messages.

    The report has ``conv_id``, the number of missing turns (``gaps``), of
    ``blank``, ``duplicate`` and ``truncated`` messages and of ``illegal``
    neighbours before the repair, its ``cost`` and its ``audit``: K(eep),
    R(ole changed), D(elete) or I(nsert) for every edit in order. Changing a role
    or inserting a message costs 3, deleting one 4, and a truncated message that
    stays 3; blank and duplicate ones must go. The repaired messages have
    ``conv_id, step, role, text``, with an empty text if inserted.

    Messages are taken by turn (null first), then role and text. Null roles and
    texts count as empty, messages without a conv_id form one conversation,
    other columns are not looked at, and an empty table gives empty results. A
    conversation's edits are planned in one task, from two letters and two
    numbers per message; its texts stay spread.
    """
    rows = stored(with_faults(messages), "conversation-repair")
    listed = F.sort_array(F.collect_list(F.struct("place", "turn", "code")))
    by_conversation = rows.groupBy("conv_id").agg(listed.alias("rows")).select(
        "conv_id", F.col("rows.place").alias("places"), F.col("rows.turn").alias("turns"),
        F.array_join("rows.code", "").alias("codes"))
    kind = messages.schema["conv_id"].dataType.simpleString()
    report = stored(by_conversation.mapInArrow(
        _summaries, f"conv_id {kind}, " + ", ".join(f"{name} long" for name in _COUNTS) +
        ", audit string, remaining array<struct<place: long, role: string>>"), "conversation-repair")
    steps = report.select("conv_id", F.posexplode("remaining").alias("step", "message")).select(
        "conv_id", "step", "message.place", F.col("message.role").alias("new_role"))
    repaired = steps.join(rows.select("place", "role", "text"), "place", "left").select(
        "conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report.drop("remaining"), repaired


def conversation_digests(messages: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of every conversation's ``role:text`` lines, by ``step``; texts are hashed as they stream by."""
    kind = messages.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, found = [], []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"]):
                if digest is None or conv_id != current:
                    if digest is not None:
                        ids.append(current)
                        found.append(digest.hexdigest())
                    current, digest = conv_id, sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch["conv_id"].type), pa.array(found, pa.string())],
                                             names=["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch["conv_id"].type), pa.array([digest.hexdigest()])],
                                             names=["conv_id", "sha256"])

    lines = messages.select("conv_id", "step", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(
        run, f"conv_id {kind}, sha256 string")


def repair_report(messages: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with the digest of every repaired conversation."""
    report, repaired = repair_conversations(messages)
    digests = conversation_digests(repaired).select(F.col("conv_id").alias("repaired_id"), "sha256")
    return report.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id").select(
        "*", F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")).drop("sha256")
