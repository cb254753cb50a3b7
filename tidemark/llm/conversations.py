"""Repairs conversations so that user and assistant take turns, with the cheapest edits.

A conversation is empty or an optional system message and then whole exchanges,
each a user's message and an assistant's answer. The cheapest edits are a shortest
path over the rows of a conversation and the four states that it can be in (nothing
yet, after the system message, after a user, after an answer).

Conversations of any length are cut into chunks that are solved at the same time.
A chunk first assumes that the conversation ends with it and that it starts in the
state of a new conversation. It then compares that with what its neighbours found:
the costs at its end may differ by a constant, which changes no choice, and is
solved again if they differ otherwise. Costs forget what lies far behind within a
few rows, so the chunks agree after a few passes, whatever their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.quality import SPACE
from tidemark.llm.storage import settled

CHUNK_BITS = 15
#: Costs of the edits, and of a truncated message that stays.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Edits in the order in which equally cheap ones are chosen.
EDITS = "DIKR"
# States: 0 nothing yet, 1 after the system message, 2 after a user, 3 after an answer.
_NEXT = np.array([2, 2, 3, 2])  # where the message that is due leads
_DUE = np.array([1, 1, 2, 1])  # whose message is due: 1 user, 2 assistant
_AT_END = np.array([0, 2 * INSERT, INSERT, 0])  # what it costs to end in each state
_NEVER = 1 << 20
_BLANK, _CUT, _AGAIN = 4, 8, 16  # marks of a row besides its role


def ordered(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, a number that rises along each conversation, and ``code``.

    Rows are taken by ``turn`` (nulls first), then by role and text. The lowest two
    bits of ``code`` tell how the role begins (system, user, assistant, other), the
    next two whether the text is blank or cut off.
    """
    sorted_rows = turns.select("conv_id", "turn", "role", "text").repartitionByRange("conv_id", "turn", "role", "text")
    sorted_rows = sorted_rows.sortWithinPartitions("conv_id", "turn", "role", "text")
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    solid = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    fault = F.when(solid == "", _BLANK).when(F.right(solid, F.lit(1)).isin(".", "!", "?"), 0).otherwise(_CUT)
    return settled(sorted_rows.select("*", F.monotonically_increasing_id().alias("place"), (role + fault).alias("code")), "turns")


def chunks(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``chunk``, the first ``place`` and the codes of its rows in order.

    A message that repeats an earlier one of its conversation is marked.
    """
    same = (F.xxhash64("role", "text").alias("h"), F.xxhash64("text", "role", F.lit(1)).alias("i"))
    told = rows.where(F.col("code").bitwiseAND(_BLANK) == 0).select("conv_id", "place", *same)
    first = told.groupBy("conv_id", "h", "i").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = told.join(first, ["conv_id", "h", "i"]).where("place > first").select("place", F.lit(_AGAIN).alias("again"))
    marked = rows.select("conv_id", "place", "code").join(again, "place", "left")
    code = (F.col("code") + F.coalesce("again", F.lit(0))).alias("code")
    each = marked.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk"))
    return each.agg(F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", code)))["code"].alias("codes"))


def options(code: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Costs from one row on, by chunk and state, if it is deleted, kept or given the role that is due."""
    stay = np.where(code & _CUT, TRUNCATED, 0) + np.where(code & (_BLANK | _AGAIN), _NEVER, 0)
    moved = after[:, _NEXT] + stay[:, None]
    kept = np.where((code & 3)[:, None] == _DUE, moved, _NEVER)
    kept[:, 0] = np.where(code & 3 == 0, after[:, 1] + stay, kept[:, 0])
    return np.stack([after + DELETE, kept, moved + REROLE], axis=2)


def solve(codes: np.ndarray, lengths: np.ndarray, ends: np.ndarray, state: np.ndarray, last: np.ndarray):
    """The cheapest edits of many chunks at once.

    ``codes`` has a column per chunk, the longest first, ``ends`` the costs behind each
    chunk by state, ``state`` the one it starts in, ``last`` whether a conversation
    ends with it. Returns the costs before each chunk less their minimum, the state
    that it leaves and a number per row: its edit's place in ``EDITS``, plus 4 for each
    insertion before it, 16 if an assistant is due then, 32 for each insertion after it.
    """
    steps = len(codes)
    reach = np.searchsorted(-lengths, -np.arange(steps), side="left")  # chunks with more rows than each step
    costs = np.zeros((steps + 1, len(lengths), 4), dtype=np.int32)
    costs[steps] = ends
    for i in range(steps - 1, -1, -1):
        m = reach[i]
        costs[i] = costs[i + 1]
        best = options(codes[i, :m], costs[i + 1, :m]).min(axis=2)
        user, answer = np.minimum(best[:, 2], best[:, 3] + INSERT), np.minimum(best[:, 3], best[:, 2] + INSERT)
        costs[i, :m] = np.stack([np.minimum(best[:, 0], user + INSERT), np.minimum(best[:, 1], user + INSERT), user, answer], axis=1)

    edits = np.zeros(codes.shape, dtype=np.uint8)
    state = state.copy()
    for i in range(steps):
        m = reach[i]
        own, at = np.arange(m), state[:m]
        choice = options(codes[i, :m], costs[i + 1, :m])
        for _ in range(2):
            least = costs[i, own, at]
            insert = (choice[own, at, 0] > least) & (costs[i, own, _NEXT[at]] + INSERT == least)
            edits[i, :m] += np.where(insert, 4, 0).astype(np.uint8)
            at = np.where(insert, _NEXT[at], at)
        pick = choice[own, at].argmin(axis=1)  # the first of equals
        edits[i, :m] += np.array([0, 2, 3], dtype=np.uint8)[pick] + np.where(_DUE[at] == 2, 16, 0).astype(np.uint8)
        opening = (at == 0) & (codes[i, :m] & 3 == 0) & (pick == 1)
        state[:m] = np.where(pick == 0, at, np.where(opening, 1, _NEXT[at]))
    edits[lengths - 1, np.arange(len(lengths))] += np.where(last, 32 * _AT_END[state] // INSERT, 0).astype(np.uint8)
    return costs[0] - costs[0].min(axis=1, keepdims=True), state, edits


def solved(parts: DataFrame) -> DataFrame:
    """Solve each chunk for the costs ``ends`` behind it and the ``state`` it starts in."""
    names = parts.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.column("codes")
            flat, lengths = rows.flatten().to_numpy(), rows.value_lengths().to_numpy()
            borders = np.cumsum([0, *lengths])
            ends = batch.column("ends").flatten().to_numpy().reshape(-1, 4)
            state, last = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("state", "last"))
            starts, left, edits = np.zeros_like(ends), np.zeros_like(state), np.zeros(len(flat), dtype=np.int32)
            order, at = np.argsort(-lengths, kind="stable"), 0
            while at < len(order):  # chunks of like length, so that few steps have no row
                own = order[at : at + max(1, (1 << 18) // int(lengths[order[at]]))]
                place = borders[own] + np.arange(lengths[own[0]])[:, None]
                there = place < borders[own + 1]
                codes = flat[np.where(there, place, 0)]
                starts[own], left[own], found = solve(codes, lengths[own], ends[own], state[own], last[own])
                edits[place[there]] = found[there]
                at += len(own)
            made = (
                pa.FixedSizeListArray.from_arrays(pa.array(starts.ravel()), 4).cast(pa.list_(pa.int32())),
                pa.array(left),
                pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(edits)),
            )
            yield pa.record_batch([*batch.columns, *made], [*names, "starts", "left", "edits"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    return parts.mapInArrow(run, f"{schema}, starts array<int>, left int, edits array<int>")


def agreed(parts: DataFrame) -> DataFrame:
    """``solved`` chunks whose borders fit those of their neighbours."""
    near = Window.partitionBy("conv_id").orderBy("chunk")
    at_end = F.array(*[F.lit(int(x)) for x in _AT_END])
    last = F.lead("chunk").over(near).isNull()
    done = solved(parts.select("*", at_end.alias("ends"), F.lit(0).alias("state"), last.alias("last")))
    while True:
        done = settled(done, "chunks")
        due = done.withColumn("due_ends", F.coalesce(F.lead("starts").over(near), "ends"))
        due = due.withColumn("due_state", F.coalesce(F.lag("left").over(near), "state"))
        fits = (F.col("due_ends") == F.col("ends")) & (F.col("due_state") == F.col("state"))
        if due.where(~fits).isEmpty():
            return done
        again = due.where(~fits).withColumn("ends", F.col("due_ends")).withColumn("state", F.col("due_state"))
        done = due.where(fits).select(done.columns).union(solved(again.select(*parts.columns, "ends", "state", "last")))


def repaired(turns: DataFrame) -> DataFrame:
    """Every message of ``turns`` with its fault and edit, and every inserted one.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A text
    without a visible character is ``blank``, one whose role and text occurred earlier in
    the conversation a ``duplicate``, one that does not end in ``.``, ``!`` or ``?``
    ``truncated``; the first that holds is its ``fault``. Blank and duplicate messages go.

    Returns ``conv_id``, ``place`` and ``step`` (the order of rows in a conversation),
    ``turn``, ``role`` and ``fault`` as found (null for an inserted row), ``edit`` (K keep,
    R change the role, D delete, I insert), ``new_role`` and ``new_text`` (null for a
    deleted row). Of equally cheap repairs it takes the one whose edits come first in the
    alphabet. A null role is a role of its own, a null text is blank; repeated rows are
    duplicates; very long texts are compared by hash. An empty table gives no rows.
    """
    rows = ordered(turns)
    found = agreed(chunks(rows)).select("place", F.posexplode(F.arrays_zip("codes", "edits")).alias("i", "x"))
    found = found.select((F.col("place") + F.col("i")).alias("place"), F.col("x.codes").alias("marks"), F.col("x.edits").alias("found"))

    def bits(low: int, n: int):
        return F.shiftright("found", low).bitwiseAND((1 << n) - 1)

    def inserted(role: str):
        return F.struct(F.lit("I").alias("edit"), F.lit(role).alias("new_role"), F.lit("").alias("new_text"))

    user, answer, n, tail = inserted("user"), inserted("assistant"), bits(2, 2), bits(5, 2)
    before = F.slice(F.when(bits(4, 1) == 1, F.array(answer, user)).otherwise(F.array(user, answer)), 3 - n, n)
    behind = F.slice(F.array(user, answer), 3 - tail, tail)
    edit = F.substring(F.lit(EDITS), bits(0, 2) + 1, F.lit(1))
    due = F.when(bits(4, 1) == 1, "assistant").otherwise("user")
    stays = edit != "D"
    new_role = F.when(edit == "K", F.col("role")).when(stays, due)
    own = F.struct(edit.alias("edit"), new_role.alias("new_role"), F.when(stays, F.col("text")).alias("new_text"))
    marks = F.col("marks")
    fault = F.when(marks.bitwiseAND(_BLANK) > 0, "blank").when(marks.bitwiseAND(_AGAIN) > 0, "duplicate")
    fault = fault.when(marks.bitwiseAND(_CUT) > 0, "truncated")
    each = rows.join(found, "place").select("*", fault.alias("fault"), F.posexplode(F.concat(before, F.array(own), behind)).alias("step", "made"))
    given = [F.when(F.col("made.edit") != "I", F.col(c)).alias(c) for c in ("turn", "role", "fault")]
    return each.select("conv_id", "place", "step", *given, "made.edit", "made.new_role", "made.new_text")


def repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """What ``repaired`` found and did in each conversation of ``ids``, one row for each.

    ``gaps`` counts turn numbers that are missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the faults, ``illegal`` neighbouring messages
    whose roles may not follow each other. ``cost`` is that of the edits, ``audit`` lists
    them, ``repaired_sha256`` is over the lines ``role:text`` of the repaired conversation.
    A conversation without messages has zeros, no edits and the hash of an empty text.
    ``conv_id`` must be an integer.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    price = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
    names = ("conv_id", *counts, "audit", "repaired_sha256")
    schema = pa.schema([(c, pa.string() if c in names[-2:] else pa.int64()) for c in names])
    rows = repaired(turns).withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads each conversation once, in order, and keeps only running totals."""
        who = n = digest = None
        audit, turn, initial, any_text = [], None, None, False

        def row() -> dict:
            return {"conv_id": who, **n, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

        for batch in batches:
            out = []
            for conv, at, role, fault, edit, new_role, new_text in zip(*(batch.column(c).to_pylist() for c in
                    ("conv_id", "turn", "role", "fault", "edit", "new_role", "new_text"))):
                if n is None or conv != who:
                    if n is not None:
                        out.append(row())
                    who, n, digest = conv, dict.fromkeys(counts, 0), hashlib.sha256()
                    audit, turn, initial, any_text = [], None, None, False
                audit.append(edit)
                n["cost"] += price[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
                if edit != "I":
                    if fault:
                        n[fault] += 1
                    if at is not None:
                        n["gaps"] += max(0, at - turn - 1) if turn is not None else 0
                        turn = at
                    if initial is not None and initial + (role or " ")[:1] not in ("su", "ua", "au"):
                        n["illegal"] += 1
                    initial = (role or " ")[:1]
                if edit != "D":
                    digest.update(f"{chr(10) if any_text else ''}{new_role or ''}:{new_text or ''}".encode())
                    any_text = True
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
        if n is not None:
            yield pa.RecordBatch.from_pylist([row()], schema)

    found = rows.mapInArrow(report, f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
    all_ids = ids.select(F.col("conv_id").alias("_id")).distinct()
    empty = {**dict.fromkeys(counts, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    joined = all_ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(x)).alias(c) for c, x in empty.items()])
