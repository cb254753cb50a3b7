"""Finds benchmark passages in documents, also where they were lightly edited.

A passage of ``m`` characters that occurs with at most ``k`` edits keeps at least
``m - q + 1 - k * q`` of its ``q``-character grams, all on nearby diagonals (place
in the document minus place in the passage). Shared grams are counted in
overlapping bands of diagonals. Bands that reach the bound are aligned if they
reach it with short grams too, of which edits spoil fewer. Passages that ``k``
edits can leave without a long gram are sought by short grams alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import IS_SPACE, bytes_of, prefix_hash, slices, span_hash

GRAM, SHORT_GRAM = 8, 4
BLOCK_CHARS = 4_000_000
_TABLE_BITS = 23

_LOWER = np.arange(1 << 16, dtype=np.uint32)
for _i in range(1 << 16):
    if not 0xD800 <= _i < 0xE000 and len(chr(_i).lower()) == 1:
        _LOWER[_i] = ord(chr(_i).lower())


def letters(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case characters with white space as single spaces, text borders, and places.

    ``places`` gives each character's place in its own text.
    """
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    edges = np.append(0, np.cumsum((data & 0xC0) != 0x80))[borders]
    codes = np.where(codes < 1 << 16, _LOWER[np.minimum(codes, 0xFFFF)], codes)
    space = IS_SPACE[np.minimum(codes, 255)] & (codes < 256)
    codes = np.where(space, np.uint32(32), codes)
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[edges[:-1][np.diff(edges) > 0]] = True
    places = np.arange(len(codes)) - np.repeat(edges[:-1], np.diff(edges))
    return codes[keep], np.append(0, np.cumsum(keep))[edges], places[keep]


def grams(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` characters from each place on."""
    n = max(0, len(codes) - size + 1)
    low = (codes & 0xFF).astype(np.uint8) ^ ((codes >> 8) * 37 & 0xFF).astype(np.uint8)
    at = np.arange(n)
    return span_hash(prefix_hash(low), at, at + size)


def edits(passage: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int, int]:
    """Fewest edits that turn a part of ``region`` into ``passage``, and that part.

    The region is little longer than the passage, so only a band of the table is
    computed.
    """
    if len(region) + most < len(passage):
        return most + 1, 0, 0
    at = region.tobytes().find(passage.tobytes())
    if at >= 0 and at % region.itemsize == 0:  # unedited
        return 0, at // region.itemsize, at // region.itemsize + len(passage)
    wide = len(region) - len(passage) + 2 * most + 1
    steps = np.arange(wide)
    # row i holds the costs at region places i - most .. ; place and start travel together
    scale = 1 << 32
    cost = np.where(steps >= most, steps - most, scale << 20)
    for i, c in enumerate(passage.tolist()):
        here = i - most + steps
        other = region[np.clip(here, 0, len(region) - 1)] != c
        other |= (here < 0) | (here >= len(region))
        new = cost + other * scale
        new[:-1] = np.minimum(new[:-1], cost[1:] + scale)
        new = np.minimum.accumulate(new - steps * scale) + steps * scale
        cost = new
    cost = cost[: len(region) - len(passage) + most + 1]  # what ends within the region
    best = int(np.argmin(cost // scale))
    return int(cost[best] // scale), int(cost[best] % scale), len(passage) - most + best


class Passages:
    """Those of a block of benchmark passages that need grams of ``size``, indexed by these."""

    def __init__(self, items: list[tuple[object, str]], share: float, size: int) -> None:
        self.size, self.ids, self.codes = size, [], []
        for item_id, text in items:
            codes, _, _ = letters(*bytes_of(pa.array([text.strip()])))
            long = len(codes) - GRAM + 1 > int(len(codes) * share) * GRAM
            if len(codes) >= GRAM and long == (size == GRAM):
                self.ids.append(item_id)
                self.codes.append(codes)
        sizes = np.array([len(c) for c in self.codes], dtype=np.int64)
        self.most = (sizes * share).astype(np.int64)
        self.bound = np.maximum(sizes - size + 1 - self.most * size, 1)
        self.short = [grams(c, SHORT_GRAM) for c in self.codes]
        found = [grams(c, size) for c in self.codes] or [np.zeros(0, dtype=np.uint64)]
        keys = np.concatenate(found)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(sizes)), [len(g) for g in found][: len(sizes)])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in found])[order]
        self.there = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.there[self.keys >> np.uint64(64 - _TABLE_BITS)] = True

    def find(self, codes: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, passage, edits, and start and end in ``codes``, once per occurrence found."""
        if not self.ids:
            return
        keys = grams(codes, self.size)
        at = np.flatnonzero(self.there[keys >> np.uint64(64 - _TABLE_BITS)])
        low = np.searchsorted(self.keys, keys[at])
        count = np.searchsorted(self.keys, keys[at], side="right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        if not len(at):
            return
        entry = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        at = np.repeat(at, count)
        text = np.searchsorted(edges, at, side="right") - 1
        item = self.item[entry]
        diagonal = at - self.place[entry] - edges[text] + (1 << 20)
        step = np.maximum(self.most[item], 1)
        pair, band = text * len(self.ids) + item, diagonal // step
        spread = int(band.max()) + 1
        # every hit counts in two bands, of which each begins where the one before is half through
        keys, n = np.unique(np.concatenate([pair * spread + band, pair * spread + band - 1]), return_counts=True)
        pair, band = np.divmod(keys, spread)
        text, item = np.divmod(pair, len(self.ids))
        reached = n >= self.bound[item]
        short = grams(codes, SHORT_GRAM)
        done: dict[tuple[int, int], int] = {}
        for text, item, band in zip(text[reached].tolist(), item[reached].tolist(), band[reached].tolist()):
            most, passage = int(self.most[item]), self.codes[item]
            begin = band * max(most, 1) - (1 << 20) + int(edges[text])
            a = max(begin - most, int(edges[text]), done.get((text, item), 0))
            b = min(begin + 2 * max(most, 1) + len(passage) + most, int(edges[text + 1]))
            left = np.isin(self.short[item], short[a : max(a, b - SHORT_GRAM + 1)]).sum()
            if left < len(self.short[item]) - most * SHORT_GRAM:
                continue
            n_edits, start, end = edits(passage, codes[a:b], most)
            if n_edits <= most:
                done[text, item] = a + end
                yield text, item, n_edits, a + start, a + end


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.1) -> DataFrame:
    """Every place where a document holds a benchmark passage.

    A passage counts as found if at most ``share`` of its characters were edited.
    Case and runs of white space do not count. ``docs`` has
    ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.

    Returns ``doc_id``, ``item_id``, ``edits``, and ``start`` and ``end`` in
    characters of the text. Null and empty texts hold nothing; passages under eight
    characters are too short to tell and are left out. Equal passages are each
    reported, and so is each repeated row. The benchmark is matched in blocks of
    about ``BLOCK_CHARS`` characters, each against all documents.
    """
    usable = benchmark.where("length(trim(text)) > 0").select("item_id", "text")
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS)
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, edits int, start long, end long"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = [(r["item_id"], r["text"]) for r in rows]
        out = out.union(docs.select("doc_id", "text").mapInArrow(_search(items, share), schema))
    return out


def _search(items: list[tuple[object, str]], share: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [Passages(items, share, size) for size in (GRAM, SHORT_GRAM)]
        for batch in slices(batches, "text"):
            codes, edges, places = letters(*bytes_of(batch.column("text")))
            for passages in indexes:
                found = list(passages.find(codes, edges))
                if not found:
                    continue
                text, item, n, start, end = (list(x) for x in zip(*found))
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array(text)),
                        pa.array([passages.ids[i] for i in item]),
                        pa.array(n, pa.int32()),
                        pa.array(places[start]),
                        pa.array(places[np.array(end) - 1] + 1),
                    ],
                    ["doc_id", "item_id", "edits", "start", "end"],
                )

    return search
