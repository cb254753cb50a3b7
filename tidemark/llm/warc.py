"""Web pages in WARC archives that open at any record.

An archive is a sequence of independent Zstandard frames, each with whole
records, and ends with a seek table in a skippable frame, so any Zstandard tool
unpacks it and a reader finds a record by unpacking one frame. The index that
the writer returns maps each page to its file, frame and offset in the frame.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import create_file, new_folder, open_file, settled
from tidemark.llm.text import slices

FRAME_BYTES = 1 << 20
#: The standard's name for revisits whose payload is stored elsewhere.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TABLE_FRAME, _TABLE_END = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id long, file string, frame long, at long, size long"


def with_originals(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: the page with the same payload and the largest ``page_id``.

    It is null for that page itself, for rows that repeat its id, and for payloads
    under ``min_bytes`` bytes. A null html counts as empty.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = settled(
        pages.where(F.octet_length(body) >= min_bytes).select("page_id", F.sha1(body).alias("digest")), "digests"
    )
    kept = keyed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_least"))
    kept = settled(kept.where(F.col("_least") < F.col("refers_to")).drop("_least"), "originals")
    revisits = keyed.join(kept, "digest").where(F.col("page_id") < F.col("refers_to"))
    revisits = revisits.select("page_id", F.unhex("digest").alias("_digest"), "refers_to").distinct()
    # an id that occurs with several payloads refers by each row's own payload
    own = pages.select("page_id", "url", "html", F.unhex(F.sha1(body)).alias("_digest"))
    return own.join(revisits, ["page_id", "_digest"], "left").drop("_digest")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit that names the page with the payload.

    A response holds a whole HTTP message. ``date`` is when the page was archived. A page
    without a url is filed under its own id.
    """
    own = f"urn:page:{'' if page_id is None else page_id}"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{own}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {''.join((url or '').split()) or own}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        f"WARC-Payload-Length: {len(payload)}",
    ]
    if refers_to is None:
        message = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        body = message.encode() + payload
        lines.append("Content-Type: application/http; msgtype=response")
    else:
        body = b""
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines.append(f"Content-Length: {len(body)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and body of the record that ``data`` holds."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    return headers, rest[: int(headers["content-length"])]


class Bundle:
    """Writes records into one archive, a frame at a time."""

    def __init__(self, out) -> None:
        self.out, self.frames, self.waiting, self.size = out, [], [], 0
        self.pack = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> tuple[int, int, int]:
        """Frame, offset in its unpacked bytes, and size of the record."""
        if self.size and self.size + len(data) > FRAME_BYTES:
            self._flush()
        place = (len(self.frames), self.size, len(data))
        self.waiting.append(data)
        self.size += len(data)
        return place

    def _flush(self) -> None:
        if self.waiting:
            packed = self.pack.compress(b"".join(self.waiting))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.waiting, self.size = [], 0

    def close(self) -> None:
        self._flush()
        table = np.array(self.frames, dtype="<u4").tobytes()
        end = np.array([len(self.frames)], dtype="<u4").tobytes() + b"\0" + np.array([_TABLE_END], "<u4").tobytes()
        self.out.write(np.array([_TABLE_FRAME, len(table) + len(end)], dtype="<u4").tobytes() + table + end)
        self.out.close()


class Archive:
    """Reads frames of one archive through its seek table."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.size()
        end = source.read_at(9, size - 9)
        if int.from_bytes(end[5:], "little") != _TABLE_END:
            raise ValueError("the archive has no seek table")
        n = int.from_bytes(end[:4], "little")
        self.sizes = np.frombuffer(source.read_at(8 * n, size - 9 - 8 * n), dtype="<u4").reshape(n, 2).astype(np.int64)
        self.starts = np.cumsum([0, *self.sizes[:, 0]])

    def frame(self, k: int) -> bytes:
        data = self.source.read_at(int(self.sizes[k, 0]), int(self.starts[k]))
        return zstandard.ZstdDecompressor().decompress(data)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` and ``refers_to`` as archives; returns the index.

    Every row becomes one record. A null html is an empty payload.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, name = None, ""
        for batch in slices(batches, "html"):
            if bundle is None:
                name, out = create_file(folder, f"pages-{TaskContext.get().partitionId():06d}", ".warc.zst")
                bundle = Bundle(out)
            rows = []
            for page in batch.select(["page_id", "url", "html", "refers_to"]).to_pylist():
                data = record(page["page_id"], page["url"], (page["html"] or "").encode(), page["refers_to"], date)
                rows.append((page["page_id"], name, *bundle.add(data)))
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch(
                [pa.array(x, k) for x, k in zip(columns, kinds)], ["page_id", "file", "frame", "at", "size"]
            )
        if bundle is not None:
            bundle.close()

    return settled(pages.mapInArrow(write, _INDEX), "warc-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """What the archives say of every indexed record, reading each frame once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, archive, at, data = None, None, None, b""
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, at = row["file"], None
                    archive = Archive(open_file(folder, name))
                if row["frame"] != at:
                    at = row["frame"]
                    data = archive.frame(at)
                head, body = parse(data[row["at"] : row["at"] + row["size"]])
                digest = head["warc-payload-digest"].removeprefix("sha1:")
                payload = body.partition(b"\r\n\r\n")[2]
                if head["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of page {row['page_id']} is damaged")
                refers = head.get("warc-refers-to")
                out.append(
                    (
                        row["page_id"],
                        int(head["warc-payload-length"]),
                        digest,
                        head["warc-type"],
                        int(refers[len("<urn:page:") : -1]) if refers else None,
                    )
                )
            if out:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names)

    by_frame = index.repartition("file", "frame").sortWithinPartitions("file", "frame", "at")
    return by_frame.mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(spark: SparkSession, pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Archive ``pages`` in a new shared folder and describe every record read back.

    Repeated rows give repeated records; other columns are ignored.
    """
    folder = new_folder(spark, "warc")
    return read_archives(write_archives(with_originals(pages, min_bytes), folder), folder)
