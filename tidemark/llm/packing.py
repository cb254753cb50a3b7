"""Packs documents into training sequences of a fixed length with little padding.

How full the sequences get depends only on how many pieces there are of each
length. That histogram has at most one row per token of a sequence, however many
documents there are, so one search plans the packing of the whole corpus and
Spark applies the plan to the pieces where they are.

The search is bin completion: take the longest piece left, list the fillings of
the room beside it that no other filling dominates, and branch over them. A
branch ends when even a packing without further waste could not beat the best
one found, which at first is the best-fit packing.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import settled
from tidemark.llm.text import slices
from tidemark.llm.tokens import encoder

#: Lengths in one sequence with how often each occurs, and how many such sequences.
Pattern = tuple[dict[int, int], int]

ROWS_PER_GROUP = 1_000_000


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of each document: its ids and ``end_id``, cut if over ``capacity``.

    The first piece of a cut document takes the rest of the division, all others
    are full. A null or empty text is the end id alone. Repeated rows stay apart.
    Columns besides ``doc_id`` and ``text`` are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, borders = encoder(tokenizer).encode_all(batch.column("text"))
            rows, out = [], []
            for i, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                start, piece = 0, 0
                while start < len(own):
                    size = (len(own) - start) % capacity or capacity
                    rows.append(i)
                    out.append((piece, start, size, zlib.crc32(own[start : start + size])))
                    start, piece = start + size, piece + 1
            piece, start, length, crc = (pa.array(x) for x in zip(*out))
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(rows)), piece.cast(pa.int32()), start, length, crc],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def likely_fillings(left: np.ndarray, room: int, width: int) -> list[list[int]]:
    """Up to ``width`` good ways to fill ``room`` with the pieces ``left`` (counts by length).

    First come two, then three pieces that leave no waste, the most even first so that
    small pieces stay for later, and last the filling that best fit would choose.
    """
    there = left[: room + 1] > 0
    sizes = np.flatnonzero(there)

    def pairs(total: int, most: int) -> list[list[int]]:
        small = np.arange(total // 2, 0, -1)
        at = small[there[small] & there[total - small]][:most]
        return [[total - x, x] for x in at.tolist() if 2 * x < total or left[x] > 1]

    found = pairs(room, width)
    for x in sizes[::-1][: 4 * width].tolist() if not found else []:
        if room - x >= 2:
            found += [[x, *p] for p in pairs(room - x, 1) if left[x] > p.count(x)]
        if len(found) >= width:
            break
    if len(found) < width:
        best, rest = [], room
        for x in sizes[::-1].tolist():
            n = min(int(left[x]), rest // x)
            if n > 0:
                best += [x] * n
                rest -= n * x
        found.append(best)
    return found[:width]


def fillings(left: np.ndarray, room: int, width: int) -> Iterator[list[int] | None]:
    """All undominated ways to fill ``room`` with the pieces ``left``, the likely ones first.

    One piece that fits exactly dominates every other filling. A filling is also dominated
    if a longer piece that is left could take the place of one or two of its pieces, or of
    none. Each of those gives None, so that the caller can count the work.
    """
    room = max(room, 0)
    sizes = np.flatnonzero(left[: room + 1])[::-1].tolist()
    if not sizes or sizes[0] == room:
        yield sizes[:1]
        return
    likely = likely_fillings(left, room, width)
    yield from likely
    tried = {tuple(sorted(x, reverse=True)) for x in likely}

    def dominated(filling: list[int], waste: int) -> bool:
        used = Counter(filling)
        spare = [x for x in reversed(sizes) if left[x] > used[x]]
        kinds = sorted(used)
        both = {x + y for i, x in enumerate(kinds) for y in kinds[i:] if x != y or used[x] > 1}

        def fits(least: int, most: int) -> bool:
            at = bisect_left(spare, least)
            return at < len(spare) and spare[at] <= most

        return fits(1, waste) or any(fits(x + 1, x + waste) for x in kinds) or any(fits(x, x + waste) for x in both)

    def extend(filling: list[int], at: int, rest: int) -> Iterator[list[int] | None]:
        for i in range(at, len(sizes)):
            x = sizes[i]
            for n in range(min(int(left[x]), rest // x), 0, -1):
                yield from extend(filling + [x] * n, i + 1, rest - n * x)
        yield None if tuple(filling) in tried or dominated(filling, rest) else filling

    yield from extend([], 0, room)


def plan(counts: dict[int, int], capacity: int, nodes: int = 10_000, width: int = 4) -> list[Pattern]:
    """Few sequences of ``capacity`` that hold ``counts`` pieces of each length.

    ``nodes`` bounds the search, which otherwise ends with the fewest possible. When it
    runs out, the best packing found so far is used; it never needs more sequences than
    best fit. ``width`` is the number of fillings tried before all others.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    lengths = np.arange(capacity + 1)
    least = max(-(-int(left @ lengths) // capacity), int(left[capacity // 2 + 1 :].sum()))

    def use(filling: list[int], once: bool = False) -> Pattern:
        sizes, n = np.unique(filling, return_counts=True)
        times = 1 if once else int((left[sizes] // n).min())
        left[sizes] -= n * times
        return dict(zip(sizes.tolist(), n.tolist())), times

    def undo(pattern: Pattern) -> None:
        for size, n in pattern[0].items():
            left[size] += n * pattern[1]

    def longest() -> int:
        at = np.flatnonzero(left)
        return int(at[-1]) if len(at) else 0

    def options(k: int) -> Iterator[tuple[list[int], bool] | None]:
        """Sequences with a piece of length ``k``: each as often as it can be, then each once."""
        own = left.copy()
        own[k] -= 1
        for once in (False, True):
            for x in fillings(own, capacity - k, width):
                repeats = x is not None and all(left[y] >= 2 * n for y, n in Counter([k, *x]).items())
                yield None if x is None or once and not repeats else ([k, *x], once)

    best: list[Pattern] = []
    while k := longest():  # best fit, the first incumbent
        filling, room = [k], capacity - k
        left[k] -= 1
        for x in np.flatnonzero(left[: room + 1])[::-1].tolist():
            n = min(int(left[x]), room // x)
            filling += [x] * n
            room -= n * x
        left[k] += 1
        best.append(use(filling))
    for p in best:
        undo(p)
    fewest = sum(t for _, t in best)

    path: list[Pattern] = []
    opened = 0
    stack = [options(longest())] if fewest > least else []
    while stack and opened < nodes and fewest > least:
        opened += 1
        option = next(stack[-1], ())
        if option == ():
            stack.pop()
            if path:
                undo(path.pop())
        if not option:
            continue
        path.append(use(*option))
        so_far = sum(t for _, t in path)
        k = longest()
        if not k:
            if so_far < fewest:
                best, fewest = list(path), so_far
            undo(path.pop())
        elif so_far + -(-int(left @ lengths) // capacity) >= fewest:
            undo(path.pop())
        else:
            stack.append(options(k))
    return best


def pack(parts: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are filled from 0 without gaps. Pieces of equal length may trade
    places; rows that are equal in every column stay separate pieces. The input
    is read several times, so pass a written table.
    """
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots, first = [], 0
    taken = dict.fromkeys(counts, 0)
    for sizes, times in plan(counts, capacity):
        offset = 0
        for size, n in sizes.items():
            slots.append((size, taken[size], first, offset, n))
            taken[size] += n * times
            offset += n * size
        first += times
    slots.sort()
    table = np.array(slots, dtype=np.int64).reshape(-1, 5)

    names = parts.columns
    # rank the pieces of one length across many groups, so that a common length spreads
    groups = max(1, sum(counts.values()) // ROWS_PER_GROUP)
    salt = F.pmod(F.xxhash64(*[c for c in names if c != "length"]), F.lit(groups)).alias("_group")
    salted = parts.select("*", salt)
    sizes = salted.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy(*[c for c in names if c != "length"])
    ranked = salted.withColumn("_rank", F.row_number().over(within)).join(sizes, ["length", "_group"])
    ranked = ranked.select(*names, (F.col("_rank") - 1 + F.col("_before")).alias("_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_of = np.searchsorted(table[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            slot = np.zeros(len(length), dtype=np.int64)
            for size in np.unique(length):
                own = length == size
                a, b = start_of[size], start_of[size + 1]
                slot[own] = a + np.searchsorted(table[a:b, 1], rank[own], side="right") - 1
            _, low, first, offset, n = table[slot].T
            at = rank - low
            columns = [batch.column(c) for c in names]
            yield pa.record_batch(
                [*columns, pa.array(first + at // n), pa.array(offset + at % n * length)],
                [*names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut, encode and pack ``docs``; see ``pieces`` and ``pack``. An empty table gives no rows."""
    return pack(settled(pieces(docs, tokenizer, capacity, end_id), "pieces"), capacity)
