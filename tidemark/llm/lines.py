"""Deletes text that an earlier document already has, by aligning pairs of documents.

Documents overlap where they share a run: consecutive lines that together hold at
least ``RUN_WORDS`` words, too many to recur by chance, however many copies there
are. Each run leads a document to the earliest one with that run, so there are
never more pairs than runs. Each pair is aligned by patience diff, and common
blocks around a run are deleted from the later document. Runs that a diff passes
over, since they are repeated or in another order, are deleted too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import settled
from tidemark.llm.text import bytes_of, prefix_hash, signed, slices, span_hash, words_of

RUN_WORDS = 10


def runs_of(hashes: np.ndarray, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first line and end of the shortest runs from and up to each line that is not blank.

    ``firsts`` has the borders of the texts in the lines. Every line of a passage
    with ``RUN_WORDS`` words or more is in a run that lies within the passage.
    """
    before = np.append(0, np.cumsum(words))
    at = np.flatnonzero(words)
    text = np.searchsorted(firsts, at, side="right") - 1
    stops = np.searchsorted(before, before[at] + RUN_WORDS)
    starts = np.searchsorted(before, before[at + 1] - RUN_WORDS, side="right") - 1
    ahead, back = stops <= firsts[text + 1], starts >= firsts[text]
    spans = np.stack([np.append(at[ahead], starts[back]), np.append(stops[ahead], at[back] + 1)])
    starts, stops = np.unique(spans, axis=1)
    return span_hash(prefix_hash(np.arange(len(hashes)), hashes), starts, stops), starts, stops


def line_hashes(docs: DataFrame) -> DataFrame:
    """``doc`` (id and text hash), a hash per line (0 if blank), and the runs with their lines."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, borders = bytes_of(batch.column("text"))
            words = words_of(data, borders, fold_case=False)
            breaks = np.flatnonzero(data == 10)
            # lines are numbered through the whole run; a text has one more than its breaks
            firsts = np.searchsorted(breaks, borders) + np.arange(len(borders))
            own = np.searchsorted(borders, words.starts, side="right") - 1
            line = np.searchsorted(breaks, words.starts) + own
            new = np.flatnonzero(np.diff(line, prepend=-1))
            last = np.append(new[1:], len(line)) - 1 if len(line) else new
            hashes, counts = np.zeros(firsts[-1], dtype=np.uint64), np.zeros(firsts[-1], dtype=np.int32)
            hashes[line[new]] = span_hash(prefix_hash(data), words.starts[new], words.ends[last])
            counts[line[new]] = last - new + 1
            runs, starts, stops = runs_of(hashes, counts, firsts)
            borders = np.searchsorted(starts, firsts)
            own = np.repeat(firsts[:-1], np.diff(borders))
            offsets = pa.array(borders.astype(np.int32))
            yield pa.record_batch(
                [
                    batch.column("doc"),
                    pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(signed(hashes))),
                    pa.ListArray.from_arrays(offsets, pa.array(signed(runs))),
                    pa.ListArray.from_arrays(offsets, pa.array((starts - own).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array((stops - own).astype(np.int32))),
                ],
                ["doc", "lines", "run", "start", "stop"],
            )

    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text")
    kind = keyed.schema["doc"].dataType.simpleString()
    return keyed.mapInArrow(hashed, f"doc {kind}, lines array<long>, run array<long>, start array<int>, stop array<int>")


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of equal elements in ``a`` and ``b`` by patience diff, in order.

    Elements that occur once in either side and stay in order split the rest,
    which is aligned in turn; equal ends of each part always belong together.
    """
    out, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        a0, a1, b0, b1 = parts.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once = Counter(b[b0:b1])
        at = {x: b0 + j for j, x in enumerate(b[b0:b1]) if once[x] == 1}
        n = Counter(a[a0:a1])
        marks = [(i, at[a[i]]) for i in range(a0, a1) if n[a[i]] == 1 and a[i] in at]
        tops: list[int] = []
        chain: list[tuple] = []
        for i, j in marks:
            k = bisect_left(tops, j)
            link = (i, j, chain[k - 1] if k else None)
            tops[k : k + 1], chain[k : k + 1] = [j], [link]
        link = chain[-1] if chain else None
        ends = (a1, b1)
        while link:
            i, j, link = link
            out.append((i, j))
            parts.append((i + 1, ends[0], j + 1, ends[1]))
            ends = (i, j)
        if chain:
            parts.append((a0, ends[0], b0, ends[1]))
    return sorted(out)


def common_lines(later: list[int], earlier: list[int], runs: list[tuple[int, int]]) -> list[int]:
    """Lines of ``later`` in common blocks that hold one of ``runs``, and those of runs outside such blocks.

    Each run is a first line and an end; ``earlier`` has all of them.
    """
    block, n, last = [-1] * len(later), 0, None
    for i, j in aligned(later, earlier):
        n += (i - 1, j - 1) != last
        block[i], last = n, (i, j)
    held = {block[a] for a, b in runs if block[a] == block[b - 1] != -1}
    inside = {i for a, b in runs for i in range(a, b)}
    return [i for i, x in enumerate(block) if x in held or i in inside]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc`` and ``removed``, the lines (from 0) that an earlier document has too."""
    known = settled(line_hashes(docs).dropDuplicates(["doc"]), "line-hashes")
    each = known.select("doc", F.explode(F.arrays_zip("run", "start", "stop")).alias("x")).select("doc", "x.*")
    found = each.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    found = settled(found.select("run", "first"), "shared-runs")
    pairs = each.join(found, "run").where(F.col("first") < F.col("doc"))
    pairs = settled(pairs.groupBy("doc", "first").agg(F.collect_list(F.struct("start", "stop")).alias("runs")), "overlaps")
    earlier = known.select(F.col("doc").alias("first"), F.col("lines").alias("earlier"))
    both = pairs.join(known.select("doc", F.col("lines").alias("later")), "doc").join(earlier, "first")
    kind = known.schema["doc"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            later, earlier, runs = (batch.column(c).to_pylist() for c in ("later", "earlier", "runs"))
            lines = [common_lines(x, y, [(r["start"], r["stop"]) for r in z]) for x, y, z in zip(later, earlier, runs)]
            yield pa.record_batch([batch.column("doc"), pa.array(lines, pa.list_(pa.int32()))], ["doc", "removed"])

    cut = both.select("doc", "later", "earlier", "runs").mapInArrow(align, f"doc {kind}, removed array<int>")
    return cut.groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Delete from each text the blocks of lines that an earlier document has.

    A block counts if it holds ``RUN_WORDS`` words or more. "Earlier" is by ``doc_id``, then by a hash of the text; lines are compared
    without white space at their ends. All columns stay; ``text`` loses the
    deleted lines and ``n_lines`` and ``n_removed`` are added (in place of columns
    of those names). A null text stays null with no lines; a document whose lines
    are all deleted has an empty text. Rows equal in id and text are one document
    and are cleaned alike. Lines repeated inside one document stay.
    """
    cut = settled(repeated_lines(docs), "repeated-lines").where(F.size("removed") > 0)
    cut = cut.select(
        F.col("doc.doc_id").alias("_id"), F.col("doc.text_hash").alias("_hash"), F.array_sort("removed").alias("_removed")
    )
    own = docs.drop("n_lines", "n_removed")
    joined = own.join(cut, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    lines = F.split("text", "\n", -1)
    gone = F.coalesce(F.size("_removed"), F.lit(0))
    left = F.filter(lines, lambda x, i: ~F.array_contains("_removed", i))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in own.columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col("_removed").isNull(), 0).otherwise(gone).cast("long").alias("n_removed"),
    )
