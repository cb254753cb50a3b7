"""Deletes every byte that lies in a long string which occurs elsewhere in the corpus.

Any 200-byte string holds an anchor: the 50-byte piece with the least hash among
its pieces. Equal strings have equal anchors at the same place, so only the bytes
around anchors that occur again have to be compared, and only with the bytes
around the same anchor. Equal surroundings are counted; different ones go into a
run-length index.

The index is the Burrows-Wheeler transform of the surroundings, of which only the
borders of its runs are kept with their text positions and match lengths. Going
through the text in order, the longest match elsewhere shrinks by one byte per
position until the next kept one, so the borders of runs give it everywhere. In
repetitive text there are few runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import settled
from tidemark.llm.text import bytes_of, mixed, prefix_hash, signed, slices, span_hash

PIECE = 50
#: Surroundings that one index holds, in bytes, and how many one anchor may bring to it.
INDEX_BYTES, INDEX_KINDS = 1 << 20, 2000
#: Bytes that the first sort of an index compares.
FIRST_STEP = 5
_PLACE = np.uint64((1 << 28) - 1)


def anchors(data: np.ndarray, borders: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all strings of ``length`` bytes in each text."""
    if len(data) < length:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    at = np.arange(len(data) - PIECE + 1)
    hashes = span_hash(prefix_hash(data), slice(len(at)), slice(PIECE, None))
    least = (hashes & ~_PLACE) | at.astype(np.uint64)
    width, reach = length - PIECE + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    ends = np.repeat(borders[1:], np.diff(borders))[: len(least)]
    places = (least[np.arange(len(least)) + length <= ends] & _PLACE).astype(np.int64)
    places = places[np.flatnonzero(np.diff(places, prepend=-1))]
    return places, hashes[places]


def match_lengths(data: np.ndarray, ends: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each byte, the longest string from there that also starts elsewhere in its group.

    ``ends`` is where each byte's own string ends; matches never cross it. Strings of
    one group lie together.
    """
    n = len(data)
    at = np.arange(n)
    room = ends - at
    padded = np.append(data, np.zeros(FIRST_STEP, dtype=np.uint8)).astype(np.int16) + 1  # 0 is a string's end

    def dense(order: np.ndarray, key: np.ndarray) -> np.ndarray:
        # one place more, with a rank less than any, stands for what is beyond a string's end
        out, sorted_key = np.zeros(n + 1, dtype=np.int32), key[order]
        new = np.ones(n, dtype=np.int32)
        new[1:] = sorted_key[1:] != sorted_key[:-1]
        out[order] = np.cumsum(new, dtype=np.int32)
        return out

    key = group.astype(np.int64)  # at most 16 bits, as every string of an index is long
    for k in range(FIRST_STEP):
        key *= 257
        key += np.where(room > k, padded[k : n + k], 0)
    ranks, step = [dense(np.argsort(key), key)], FIRST_STEP
    # ranks of the first 5, 15, 45, ... bytes, from three of the ranks before; of two where three don't fit 63 bits
    parts = 3 if n < (1 << 21) - 1 else 2
    steps = [step]
    while step < room.max():
        key = ranks[-1][:-1].astype(np.int64)
        for part in range(1, parts):
            key *= n + 1
            key += ranks[-1][np.where(room > part * step, at + part * step, n)]
        ranks.append(dense(np.argsort(key), key))
        step *= parts
        steps.append(step)
    order = np.argsort(ranks[-1][:-1] * np.int64(n) + at)  # equal strings in the order of the text

    # a run of the transform ends where the byte before the suffix changes
    before = np.full(n, -1, dtype=np.int16)
    before[1:] = data[:-1]
    before[np.flatnonzero(np.diff(ends, prepend=-1))] = -1
    before = before[order]
    border = np.ones(n + 1, dtype=bool)
    border[1:-1] = (before[1:] != before[:-1]) | (before[1:] < 0)

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = np.zeros(len(a), dtype=np.int64)
        most = np.minimum(room[a], room[b])
        levels = [(step, rank) for step, rank in zip(steps[::-1], ranks[::-1]) for _ in range(parts - 1)]
        for step, rank in levels + [(1, data)] * (FIRST_STEP - 1):
            x, y = np.minimum(a + size, n - 1), np.minimum(b + size, n - 1)
            size += np.where((size + step <= most) & (rank[x] == rank[y]), step, 0)
        return np.where(group[a] == group[b], size, 0)

    best = np.zeros(n, dtype=np.int64)
    inner = np.flatnonzero(border[1:-1]) + 1
    size = np.append(common(order[inner - 1], order[inner]), 0)
    for places in (np.append(order[inner - 1], order[-1]), np.append(order[inner], order[0])):
        reach, known = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        reach[places], known[places] = places + size, places
        np.maximum.accumulate(known, out=known)
        best = np.maximum(best, reach[known] - at)
    return np.minimum(best, room)


def covered(starts: np.ndarray, length: int) -> list[int]:
    """Runs that strings of ``length`` from the sorted ``starts`` cover: start, end, start, end, ..."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    return np.stack([starts[np.append(0, gap + 1)], starts[np.append(gap, -1)] + length], axis=1).ravel().tolist()


def _around(text: np.ndarray, wanted: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Anchor, start and end of the surroundings of each wanted anchor.

    Overlapping surroundings of one anchor join; the last number counts the anchors in them.
    """
    places, hashes = anchors(text, np.array([0, len(text)]), length)
    keep = np.isin(hashes, wanted)
    places, hashes = places[keep], hashes[keep]
    order = np.lexsort((places, hashes))
    places, hashes = places[order], hashes[order]
    starts, ends = np.maximum(places - length + PIECE, 0), np.minimum(places + length, len(text))
    new = np.ones(len(places), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (starts[1:] >= ends[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(places)) - 1 if len(first) else first
    return zip(signed(hashes[first]).tolist(), starts[first].tolist(), ends[last].tolist(), (last - first + 1).tolist())


def _batch(names: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(names)
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, names.values())], list(names))


def without_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Delete all bytes covered by strings of ``length`` bytes that occur elsewhere.

    Texts are taken as UTF-8, null as empty. Strings lie within one document;
    "elsewhere" is any other place in this or another one, also overlapping. All are
    judged on the input. ``docs`` has ``doc_id`` and ``text``; other columns are
    ignored. Rows equal in both are one document, so they do not repeat each other.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of deleted
    bytes), ``kept_sha256`` of the rest and ``removed``, the runs as start, end,
    start, end and so on. An empty table gives no rows.
    """
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text")
    doc = keyed.schema["doc"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, borders = bytes_of(batch.column("text"))
            places, hashes = anchors(data, borders, length)
            offsets = pa.array(np.searchsorted(places, borders).astype(np.int32))
            raw = memoryview(data)
            digests = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
            found = pa.ListArray.from_arrays(offsets, pa.array(signed(hashes)))
            columns = [batch.column("doc"), pa.array(np.diff(borders)), pa.array(digests), found]
            yield pa.record_batch(columns, ["doc", "n_bytes", "sha256", "anchors"])

    known = settled(keyed.mapInArrow(scan, f"doc {doc}, n_bytes long, sha256 string, anchors array<long>"), "anchors")
    each = known.dropDuplicates(["doc"]).select("doc", F.explode("anchors").alias("anchor"))
    again = each.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = each.join(settled(again, "anchors-again"), "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))
    texts = settled(keyed.dropDuplicates(["doc"]).join(wanted, "doc").select("doc", "text", "anchors"), "texts")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, borders = bytes_of(batch.column("text"))
            prefix, rows, owner = prefix_hash(data), [], []
            for i, wanted in enumerate(batch.column("anchors")):
                own = data[borders[i] : borders[i + 1]]
                found = list(_around(own, wanted.values.to_numpy().view(np.uint64), length))
                rows += [(h, int(a + borders[i]), int(b + borders[i]), a, b, n) for h, a, b, n in found if b - a >= length]
                owner += [i] * (len(rows) - len(owner))
            anchor, a, b, start, end, held = np.array(rows, dtype=np.int64).reshape(-1, 6).T
            kind = signed(mixed(span_hash(prefix, a, b) + (b - a).astype(np.uint64)))
            columns = [batch.column("doc").take(pa.array(owner, pa.int64())), *(pa.array(x) for x in (anchor, kind, start, end, held))]
            yield pa.record_batch(columns, ["doc", "anchor", "kind", "start", "end", "held"])

    parts = texts.mapInArrow(locate, f"doc {doc}, anchor long, kind long, start long, end long, held long")
    parts = settled(parts, "surroundings")
    one = F.min(F.struct("doc", "start", "end")).alias("one")
    kinds = parts.groupBy("anchor", "kind").agg(F.count("*").alias("n"), F.max("held").alias("held"), one)
    kinds = settled(kinds, "kinds")
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("held").alias("most"))
    several = several.where("kinds > 1 or most > 1").drop("most")
    unsure = kinds.join(several, "anchor").select("one.*", "anchor", "kind", "n", "kinds")
    unsure = unsure.groupBy("doc").agg(F.collect_list(F.struct("anchor", "kind", "kinds", "start", "end")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {"anchor": pa.int64(), "kind": pa.int64(), "kinds": pa.int64(), "bytes": pa.binary()}
        for batch in slices(batches, "text"):
            for text, parts in zip(batch.column("text").to_pylist(), batch.column("parts").to_pylist()):
                raw = text.encode()
                yield _batch(names, [(p["anchor"], p["kind"], p["kinds"], raw[p["start"] : p["end"]]) for p in parts])

    pieces = texts.select("doc", "text").join(unsure, "doc").select("text", "parts")
    pieces = settled(pieces.mapInArrow(cut, "anchor long, kind long, kinds long, bytes binary"), "pieces")
    few = pieces.where(F.col("kinds") <= INDEX_KINDS).repartition("anchor").sortWithinPartitions("anchor")
    indexed = few.select("anchor", "kind", "bytes").mapInArrow(_indexed(length), "anchor long, kind long, runs array<long>")
    many = _counted(pieces.where(F.col("kinds") > INDEX_KINDS), length)
    copied = kinds.where("n > 1").select("anchor", "kind", F.array(F.lit(0).cast("long"), F.col("one.end") - F.col("one.start")).alias("runs"))
    verdicts = settled(copied.union(indexed).union(many).where("size(runs) > 0"), "repeats")

    spans = parts.join(verdicts, ["anchor", "kind"]).select("doc", F.transform("runs", lambda x: x + F.col("start")).alias("runs"))
    spans = spans.groupBy("doc").agg(F.flatten(F.collect_set("runs")).alias("runs"))

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {"kept": pa.string(), "removed": pa.list_(pa.int64())}
        for batch in slices(batches, "text"):
            rows = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                raw, kept, done, removed = memoryview(text.encode()), hashlib.sha256(), 0, []
                for start, end in sorted(zip(runs[::2], runs[1::2])):
                    if start > done or not removed:
                        kept.update(raw[done:start])
                        removed += [start, end]
                    removed[-1] = done = max(done, end)
                kept.update(raw[done:])
                rows.append((kept.hexdigest(), removed))
            out = _batch(names, rows)
            yield pa.record_batch([batch.column("doc"), *out.columns], ["doc", *names])

    changed = texts.select("doc", "text").join(spans, "doc").mapInArrow(delete, f"doc {doc}, kept string, removed array<long>")
    out = known.select("doc", "n_bytes", "sha256").join(settled(changed, "kept"), "doc", "left")
    runs = F.coalesce("removed", F.array().cast("array<long>"))
    gone = F.aggregate(F.transform(runs, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)
    return out.select(
        "doc.doc_id", "n_bytes", gone.alias("n_removed"), (F.size(runs) / 2).cast("long").alias("n_spans"),
        F.coalesce("kept", "sha256").alias("kept_sha256"), runs.alias("removed"),
    )


def _indexed(length: int):
    """Runs of repeated strings in each piece, from an index over a bounded number of anchors."""
    names = {"anchor": pa.int64(), "kind": pa.int64(), "runs": pa.list_(pa.int64())}

    def judge(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(x[2]) for x in rows])
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(x[2] for x in rows), dtype=np.uint8)
        group = np.unique([x[0] for x in rows], return_inverse=True)[1]
        long = match_lengths(data, np.repeat(ends, sizes), np.repeat(group, sizes)) >= length
        starts = np.flatnonzero(long)
        edges = np.searchsorted(starts, np.append(0, ends))
        runs = [covered(starts[a:b] - (e - n), length) for a, b, e, n in zip(edges[:-1], edges[1:], ends, sizes)]
        return _batch(names, [(*x[:2], r) for x, r in zip(rows, runs)])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "kind", "bytes"))):
                if size > INDEX_BYTES and row[0] != waiting[-1][0]:
                    yield judge(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[2])
        if waiting:
            yield judge(waiting)

    return index


def _counted(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many different surroundings for one index.

    Their strings are counted by hash, which spreads over all tasks.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            data, borders = bytes_of(batch.column("bytes"))
            counts = np.diff(borders) - length + 1
            row = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = at + borders[row]
            hashes = signed(span_hash(prefix_hash(data), start, start + length))
            own = [batch.column(c).take(pa.array(row)) for c in ("anchor", "kind")]
            yield pa.record_batch([*own, pa.array(at), pa.array(hashes)], ["anchor", "kind", "at", "string"])

    each = pieces.select("anchor", "kind", "bytes").mapInArrow(strings, "anchor long, kind long, at long, string long")
    again = each.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    runs = F.flatten(F.collect_list(F.array(F.col("at"), F.col("at") + length)))
    return each.join(again, ["anchor", "string"]).groupBy("anchor", "kind").agg(runs.alias("runs"))
