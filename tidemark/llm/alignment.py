"""Aligns the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text at byte offsets. Where a token of each ends at the same
offset, the two are linked, and what lies between two such offsets is a group. How
often two token ids are linked in the whole corpus tells which id of one vocabulary
stands for which of the other.

These counts come from an inverted index. For each pair of ids it holds bitmaps of
the documents that link them, one for each binary digit of the number of links
(planes). Documents are numbered in blocks, and a pair's bitmap has one compressed
part per block, so no task ever holds a whole posting list. The union of a part's
planes counts documents, the planes by their weight count links. To score the
documents, the counts travel back along the same postings, block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import settled
from tidemark.llm.text import bytes_of, prefix_hash, slices, span_hash
from tidemark.llm.tokens import encoder

#: A block ends after so many documents or links; its documents have 16-bit numbers.
BLOCK_DOCS, BLOCK_LINKS = 1 << 16, 1 << 22
#: From so many documents on a plain bitmap is smaller than a list of numbers.
DENSE = BLOCK_DOCS // 16


class Pieces:
    """Piece ids of texts that start with the space that the piece model adds to them."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = [self._bytes(i) for i in range(self.model.get_piece_size())]
        self.lengths = np.array([len(x) for x in self.bytes])

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode_all(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts in one run, each text's borders in it, and which texts they spell.

        No piece reaches over the start of a run of spaces, so a text's ids are those of
        its words in turn, and each different word is encoded once.
        """
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        solid = np.flatnonzero(~space)
        last = np.searchsorted(solid, borders[1:]) - 1  # the last word takes the spaces behind it
        ends = np.where(last >= 0, solid[np.maximum(last, 0)] if len(solid) else -1, -1)
        starts = np.flatnonzero(begins)
        text = np.searchsorted(borders, starts, side="right") - 1
        starts = np.union1d(starts[starts < ends[text]], borders[:-1])
        stops = np.append(starts[1:], len(data))
        hashes = span_hash(prefix_hash(data), starts, stops)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())]
        coded = self.model.encode([w[1:].decode() for w in words], num_threads=1)
        right = np.array([b"".join([self.bytes[i] for i in ids]) == w for ids, w in zip(coded, words)])
        flat = np.array([i for ids in coded for i in ids], dtype=np.uint32)
        sizes = np.array([len(ids) for ids in coded])
        begin, n = (np.cumsum(sizes) - sizes)[which], sizes[which]
        stop = np.cumsum(n)
        ids = flat[np.arange(stop[-1]) + np.repeat(begin - stop + n, n)]
        edges = np.append(0, stop)[np.searchsorted(starts, borders)]
        return ids, edges, np.logical_and.reduceat(right[which], np.searchsorted(starts, borders[:-1]))


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    return Pieces(path)


@lru_cache(maxsize=1)
def token_lengths(path: str) -> np.ndarray:
    """Bytes of each id of a byte-level vocabulary, which writes every byte as one character."""
    known = encoder(path, special=False).tokenizer.get_vocab()
    out = np.zeros(max(known.values()) + 1, dtype=np.int64)
    for token, i in known.items():
        out[i] = len(token)
    return out


class Aligned:
    """Ids of some texts by both tokenizers, and where their tokens end together.

    A text that is null or empty, or that its tokens do not spell, has none.
    """

    def __init__(self, texts: pa.Array, a: str, b: str) -> None:
        texts = texts.fill_null("")
        full = pc.greater(pc.binary_length(texts), 0)
        self.n = np.zeros((2, len(texts)), dtype=np.int64)  # tokens by text
        self.ids, self.cut = [np.zeros(0, dtype=np.uint32)] * 2, [np.zeros(0, dtype=bool)] * 2
        rows = np.flatnonzero(full.to_numpy(zero_copy_only=False))
        if not len(rows):
            return
        spaced = pc.binary_join_element_wise(" ", texts.filter(full), "")
        data, borders = bytes_of(spaced)
        a_ids, a_edges = encoder(a, special=False).encode_all(spaced)
        b_ids, b_edges, right = pieces(b).encode_all(data, borders)
        sizes = (token_lengths(a), pieces(b).lengths)
        spelt = np.append(0, np.cumsum(sizes[0][a_ids]))[a_edges]
        right &= np.diff(spelt) == np.diff(borders)
        self.n[:, rows] = np.stack([np.diff(a_edges), np.diff(b_edges)]) * right
        self.ids = [ids[np.repeat(right, np.diff(e))] for ids, e in ((a_ids, a_edges), (b_ids, b_edges))]
        ends = [np.cumsum(size[ids]) for size, ids in zip(sizes, self.ids)]
        if len(ends[0]):
            there = np.zeros((2, int(ends[0][-1]) + 1), dtype=bool)
            there[0, ends[0]] = there[1, ends[1]] = True
            self.cut = [there[1, ends[0]], there[0, ends[1]]]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, and id by each tokenizer, of every link."""
        text = np.repeat(np.arange(self.n.shape[1]), self.n[0])
        return text[self.cut[0]], self.ids[0][self.cut[0]], self.ids[1][self.cut[1]]

    def groups(self) -> Iterator[memoryview]:
        """Each text's groups as ``a1,a2|b1;a3|b2``."""
        ends = [np.flatnonzero(x) + 1 for x in self.cut]
        group = [np.cumsum(x) - x for x in self.cut]
        place = (
            np.arange(len(self.ids[0])) + np.append(0, ends[1])[group[0]],  # behind the other side's earlier groups
            np.arange(len(self.ids[1])) + np.append(ends[0], 0)[group[1]],
        )
        cells = np.zeros((len(self.ids[0]) + len(self.ids[1]), 9), dtype=np.uint8)  # ids have up to 8 digits
        for ids, cut, at, mark in zip(self.ids, self.cut, place, b"|;"):
            left, own = ids.astype(np.int64), np.zeros((len(ids), 9), dtype=np.uint8)
            for k in range(7, -1, -1):
                own[:, k] = np.where((left > 0) | (k == 7), left % 10 + 48, 0)
                left //= 10
                if not left.any():
                    break
            own[:, 8] = np.where(cut, mark, 44)
            cells[at] = own
        used = cells != 0
        borders = np.append(0, np.cumsum(used.sum(axis=1)))[np.cumsum([0, *self.n.sum(axis=0)])]
        text = memoryview(cells[used])
        for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
            yield text[a : max(a, b - 1)]


def bitmap(docs: np.ndarray) -> bytes:
    """A set of ascending 16-bit numbers: the numbers themselves, or a bit for each if they are many."""
    if len(docs) < DENSE:
        return docs.astype("<u2").tobytes()
    bits = np.zeros(BLOCK_DOCS, dtype=np.uint8)
    bits[docs] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def members(planes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all ``bitmap``s of a binary array, and which bitmap each is from."""
    data, borders = bytes_of(planes)
    sizes = np.diff(borders)
    dense = np.flatnonzero(sizes == BLOCK_DOCS // 8)
    listed = np.repeat(sizes != BLOCK_DOCS // 8, sizes)
    docs, own = [np.frombuffer(data[listed].tobytes(), "<u2")], [np.repeat(np.arange(len(sizes)), np.where(sizes == BLOCK_DOCS // 8, 0, sizes // 2))]
    for i in dense.tolist():
        docs.append(np.flatnonzero(np.unpackbits(data[borders[i] : borders[i + 1]], bitorder="little")))
        own.append(np.full(len(docs[-1]), i))
    return np.concatenate(docs).astype(np.int64), np.concatenate(own)


_DOCUMENT = {"doc_id": "long", "n_a": "long", "n_b": "long", "n_links": "long", "groups_sha256": "string"}
_POSTING = {"a_id": "int", "b_id": "int", "pair_docs": "long", "pair_links": "long", "planes": "array<binary>"}
_PLACE = {"block": "long", "place": "int"}


def postings(block: int, links: np.ndarray) -> dict[str, pa.Array]:
    """Index rows of one block; ``links`` has a number for each: both ids with 24 bits, the document with 16."""
    each, n = np.unique(links, return_counts=True)
    pair, docs = each >> np.uint64(16), (each & np.uint64(0xFFFF)).astype(np.int64)
    digits = [np.flatnonzero(n >> k & 1) for k in range(int(n.max()).bit_length())]
    at = np.concatenate(digits)
    plane = np.repeat(np.arange(len(digits)), [len(x) for x in digits])
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    number = np.searchsorted(first, at, side="right") - 1
    order = np.lexsort((at, plane, number))
    number, plane, at = number[order], plane[order], at[order]
    new = np.flatnonzero(np.append(True, (number[1:] != number[:-1]) | (plane[1:] != plane[:-1])))
    # a plane without documents keeps its place, so that a plane's weight follows from it
    n_planes = np.zeros(len(first), dtype=np.int64)
    np.maximum.at(n_planes, number[new], plane[new] + 1)
    offsets = np.append(0, np.cumsum(n_planes))
    maps = [b""] * int(offsets[-1])
    for slot, a, b in zip((offsets[number[new]] + plane[new]).tolist(), new.tolist(), [*new[1:].tolist(), len(at)]):
        maps[slot] = bitmap(docs[at[a:b]])
    ids = pair[first]
    return {
        "block": pa.array(np.full(len(first), block)),
        "a_id": pa.array((ids >> np.uint64(24)).astype(np.int32)),
        "b_id": pa.array((ids & np.uint64(0xFFFFFF)).astype(np.int32)),
        "pair_docs": pa.array(np.diff(np.append(first, len(pair)))),
        "pair_links": pa.array(np.add.reduceat(n, first)),
        "planes": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(maps, pa.binary())),
    }


def index(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Rows of two kinds: documents with their own figures, and postings (``a_id`` not null).

    ``a`` is the file of a byte-level tokenizer, ``b`` that of a piece model.
    """
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "array<binary>": pa.list_(pa.binary())}
    names = {**_PLACE, **_DOCUMENT, **_POSTING}

    def rows(columns: dict) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        full = [columns[c].cast(kinds[k]) if c in columns else pa.nulls(n, kinds[k]) for c, k in names.items()]
        return pa.record_batch(full, list(names))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, n_docs, waiting = TaskContext.get().partitionId() << 32, 0, []
        for batch in slices(batches, "text"):
            if n_docs + batch.num_rows > BLOCK_DOCS or sum(map(len, waiting)) >= BLOCK_LINKS:
                if sum(map(len, waiting)):
                    yield rows(postings(block, np.concatenate(waiting)))
                block, n_docs, waiting = block + 1, 0, []
            found = Aligned(batch.column("text"), a, b)
            text, a_ids, b_ids = found.links()
            waiting.append(a_ids.astype(np.uint64) << np.uint64(40) | b_ids.astype(np.uint64) << np.uint64(16) | (text + n_docs).astype(np.uint64))
            digests = [hashlib.sha256(x).hexdigest() if len(x) else "" for x in found.groups()]
            yield rows({
                "block": pa.array(np.full(batch.num_rows, block)),
                "place": pa.array(np.arange(n_docs, n_docs + batch.num_rows)),
                "doc_id": batch.column("doc_id"),
                "n_a": pa.array(found.n[0]),
                "n_b": pa.array(found.n[1]),
                "n_links": pa.array(np.bincount(text, minlength=batch.num_rows)),
                "groups_sha256": pa.array(digests, pa.string()),
            })
            n_docs += batch.num_rows
        if sum(map(len, waiting)):
            yield rows(postings(block, np.concatenate(waiting)))

    made = docs.select("doc_id", "text").mapInArrow(build, ", ".join(f"{c} {k}" for c, k in names.items()))
    return settled(made, "alignment")


def pair_counts(indexed: DataFrame) -> DataFrame:
    """``a_id``, ``b_id``, the documents and links that have them linked, and the most links of that ``b_id``."""
    found = indexed.where("a_id is not null").groupBy("a_id", "b_id")
    pairs = found.agg(F.sum("pair_docs").alias("docs"), F.sum("pair_links").alias("links"))
    return pairs.join(pairs.groupBy("b_id").agg(F.max("links").alias("most_links")), "b_id")


def scores(indexed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per document (``block``, ``place``): links with the best partner of their ``b_id``, and the sum of all counts."""
    known = pairs.select("a_id", "b_id", "links", (F.col("links") == F.col("most_links")).alias("best"))
    found = indexed.where("a_id is not null").select("block", "a_id", "b_id", "planes").join(known, ["a_id", "b_id"])
    dealt = found.select("block", "links", "best", "planes").repartition("block").sortWithinPartitions("block")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sums = None, np.zeros((3, BLOCK_DOCS), dtype=np.int64)

        def rows() -> pa.RecordBatch:
            place = np.flatnonzero(sums[2])
            columns = (np.full(len(place), block), place.astype(np.int32), sums[0, place], sums[1, place])
            return pa.record_batch([pa.array(x) for x in columns], ["block", "place", "n_best", "count_sum"])

        for batch in batches:
            own = batch.column("block").to_numpy()
            for start in np.flatnonzero(np.append(True, own[1:] != own[:-1])).tolist() if len(own) else []:
                part = batch.slice(start, int(np.searchsorted(own, own[start], side="right")) - start)
                if own[start] != block:
                    if block is not None:
                        yield rows()
                    block, sums = own[start], np.zeros_like(sums)
                planes = part.column("planes")
                n_planes = planes.value_lengths().to_numpy()
                pair = np.repeat(np.arange(len(n_planes)), n_planes)
                weight = 1 << (np.arange(len(pair)) - np.repeat(np.cumsum(n_planes) - n_planes, n_planes))
                docs, of = members(planes.flatten())
                links, best = part.column("links").to_numpy(), part.column("best").to_numpy(zero_copy_only=False)
                np.add.at(sums[0], docs, (weight * best[pair])[of])
                np.add.at(sums[1], docs, (weight * links[pair])[of])
                np.add.at(sums[2], docs, 1)
        if block is not None:
            yield rows()

    return dealt.mapInArrow(add, "block long, place int, n_best long, count_sum long")


def aligned(docs: DataFrame, a: str, b: str) -> DataFrame:
    """How well the tokens of files ``a`` and ``b`` fit each other in every document.

    ``a`` is a byte-level tokenizer, given a space and the text; ``b`` a piece model that
    adds the space itself. Strings of special tokens are plain text. Returns per row
    ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups`` and ``n_links`` (one link ends
    each group), ``n_best`` (links whose ids are linked most often of all with that ``b``
    id, ties included), ``count_sum`` (how often the ids of its links are linked in the
    corpus) and ``groups_sha256`` over the groups as ``a1,a2|b1;a3|b2``.

    A text that is null or empty, or that the tokens do not spell (``b`` reads U+2581 as
    a space), has zeros and no hash. Repeated rows count each time, very long texts
    are one block of their own, other columns are ignored. An empty table gives no rows.
    """
    indexed = index(docs, a, b)
    scored = scores(indexed, pair_counts(indexed))
    own = indexed.where("a_id is null").join(scored, ["block", "place"], "left")
    return own.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256",
    )


def token_groups(docs: DataFrame, a: str, b: str) -> DataFrame:
    """``doc_id`` and ``groups``, the aligned ids as text; see ``aligned``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            groups = [bytes(x).decode() for x in Aligned(batch.column("text"), a, b).groups()]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(groups)], ["doc_id", "groups"])

    return docs.select("doc_id", "text").mapInArrow(write, "doc_id long, groups string")
