"""Token ids of a corpus in bit-packed files with random access.

Layout of a file (integers little-endian)::

    "TIDS", bits per id (u8), 3 zero bytes, ids per block (u32), 4 zero bytes
    blocks: the ids in that many bits each, lowest bit first, padded to whole bytes
    footer: byte offset of each block (u64), document ids (i64), document
            borders in ids (u64, one more than documents)
    blocks (u64), documents (u64), footer offset (u64), "SDIT"

A vocabulary of 49,408 ids takes 16 bits per id, one of 50,257 likewise.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import create_file, new_folder, open_file, settled
from tidemark.llm.text import slices
from tidemark.llm.tokens import encoder

BLOCK_IDS = 1 << 16
_HEAD, _TAIL = 16, 28


def packed(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    shifts = np.arange(bits, dtype=np.uint32)
    return np.packbits((ids[:, None] >> shifts & 1).astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpacked(data: bytes, count: int, bits: int, first: int = 0) -> np.ndarray:
    """``count`` ids from place ``first`` of a packed block."""
    if bits == 16:
        return np.frombuffer(data, dtype="<u2", count=count, offset=2 * first).astype(np.uint32)
    raw = np.frombuffer(data + bytes(8), dtype=np.uint8)
    at = (np.arange(first, first + count, dtype=np.int64)) * bits
    byte, shift = at >> 3, (at & 7).astype(np.uint64)
    word = np.zeros(count, dtype=np.uint64)
    for k in range((bits + 14) // 8):
        word |= raw[byte + k].astype(np.uint64) << np.uint64(8 * k)
    return (word >> shift & np.uint64((1 << bits) - 1)).astype(np.uint32)


class Writer:
    """Writes one file, a block at a time."""

    def __init__(self, out, bits: int) -> None:
        self.out, self.bits = out, bits
        self.offsets, self.docs, self.borders, self.waiting, self.n_waiting = [], [], [0], [], 0
        out.write(b"TIDS" + bytes([bits, 0, 0, 0]) + np.array([BLOCK_IDS, 0], dtype="<u4").tobytes())

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        if len(ids) and int(ids.max()) >> self.bits:
            raise ValueError(f"an id of document {doc_id} needs more than {self.bits} bits")
        self.docs.append(doc_id)
        self.borders.append(self.borders[-1] + len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._flush(whole=True)

    def _flush(self, whole: bool) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, dtype=np.uint32)
        stop = len(ids) // BLOCK_IDS * BLOCK_IDS if whole else len(ids)
        for a in range(0, stop, BLOCK_IDS):
            self.offsets.append(self.out.tell())
            self.out.write(packed(ids[a : min(a + BLOCK_IDS, stop)], self.bits))
        self.waiting, self.n_waiting = [ids[stop:]], len(ids) - stop

    def close(self) -> None:
        self._flush(whole=False)
        at = self.out.tell()
        for values, kind in ((self.offsets, "<u8"), (self.docs, "<i8"), (self.borders, "<u8")):
            self.out.write(np.array(values, dtype=kind).tobytes())
        self.out.write(np.array([len(self.offsets), len(self.docs), at], dtype="<u8").tobytes() + b"SDIT")
        self.out.close()


class Reader:
    """Random access to the ids and documents of one file."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.size()
        tail = source.read_at(_TAIL, size - _TAIL)
        if tail[-4:] != b"SDIT" or source.read_at(4, 0) != b"TIDS":
            raise ValueError("not a complete token id file")
        blocks, docs, at = np.frombuffer(tail[:24], dtype="<u8").astype(int).tolist()
        self.bits = source.read_at(1, 4)[0]
        footer = source.read_at(8 * (blocks + 2 * docs + 1), at)
        self.offsets = np.append(np.frombuffer(footer, "<u8", blocks).astype(np.int64), at)
        self.docs = np.frombuffer(footer, "<i8", docs, 8 * blocks)
        self.borders = np.frombuffer(footer, "<u8", docs + 1, 8 * (blocks + docs)).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at places ``start`` to ``stop`` of the file."""
        parts = [np.zeros(0, dtype=np.uint32)]
        while start < stop:
            block, first = divmod(start, BLOCK_IDS)
            count = min(BLOCK_IDS - first, stop - start)
            data = self.source.read_at(int(self.offsets[block + 1] - self.offsets[block]), int(self.offsets[block]))
            parts.append(unpacked(data, count, self.bits, first))
            start += count
        return np.concatenate(parts)

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """Every document and its ids, reading each block once for short documents."""
        done, stop_at = 0, len(self.docs)
        while done < stop_at:
            last = int(np.searchsorted(self.borders, self.borders[done] + 16 * BLOCK_IDS, side="right")) - 1
            last = min(max(last, done + 1), stop_at)
            base = int(self.borders[done])
            ids = self.ids(base, int(self.borders[last]))
            for i in range(done, last):
                yield int(self.docs[i]), ids[self.borders[i] - base : self.borders[i + 1] - base]
            done = last


def write_ids(docs: DataFrame, folder: str, tokenizer: str, vocabulary: int, end_id: int) -> DataFrame:
    """Encode ``docs`` into files under ``folder`` in ascending order of ``doc_id``.

    ``docs`` has ``doc_id`` (integer, not null) and ``text``; a null or empty text
    is the end id alone, repeated rows are written as often as they occur, other
    columns are ignored. Returns one row per file (``file``, ``part`` in order,
    ``n_docs``, ``n_ids``); files not listed there are left over from repeated
    tasks. An empty table gives no files.
    """
    bits = max(1, (vocabulary - 1).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, name = TaskContext.get().partitionId(), None, ""
        for batch in slices(batches, "text"):
            if writer is None:
                name, out = create_file(folder, f"part-{part:06d}", ".ids")
                writer = Writer(out, bits)
            ids, borders = encoder(tokenizer).encode_all(batch.column("text"))
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), borders[:-1].tolist(), borders[1:].tolist()):
                writer.add(doc_id, np.append(ids[a:b], np.uint32(end_id)))
        if writer is not None:
            writer.close()
            yield pa.record_batch(
                [pa.array([x]) for x in (name, part, len(writer.docs), writer.borders[-1])],
                ["file", "part", "n_docs", "n_ids"],
            )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return settled(ordered.mapInArrow(write, "file string, part long, n_docs long, n_ids long"), "id-files")


def read_ids(files: DataFrame, folder: str) -> DataFrame:
    """Per document of ``write_ids``: its place in the corpus, length and checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is over the
    ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(folder, row["file"]) as source:
                    reader = Reader(source)
                    out = [(d, len(ids), zlib.crc32(ids.astype("<u4"))) for d, ids in reader.documents()]
                    doc_id, n, crc = (pa.array(x, pa.int64()) for x in zip(*out))
                    start = pa.array(reader.borders[:-1] + row["start"])
                    yield pa.record_batch([doc_id, start, n, crc], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def stored_ids(spark: SparkSession, docs: DataFrame, tokenizer: str, vocabulary: int, end_id: int) -> DataFrame:
    """Write ``docs`` as id files to a new shared folder and describe what they hold."""
    folder = new_folder(spark, "ids")
    return read_ids(write_ids(docs, folder, tokenizer, vocabulary, end_id), folder)
