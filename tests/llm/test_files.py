"""Operators that encode, pack and archive, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import zlib
from collections import Counter, defaultdict
from functools import cache
from http.client import HTTPResponse
from unittest import mock

import numpy as np
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import idfile, packing, warc
from tidemark.llm.storage import new_folder, open_file
from tidemark.llm.tokens import tokenizer_file

ODD = [
    None, "", " ", "\n\n", "a  b", "a   b\n\n c", "trail  \n", "don't, 'tis ROCK'n'roll!!", "»a», «b».", "x  y　z ",
    "Σας ΣΑΣ İ", "é ́x", "a\x1cb \x1f", "<|endoftext|> in text", "a <|endoftext|><|startoftext|>b", "<|EndOfText|>", "½ 3½ １２", "word " * 3000, "...", "\tq\r\nB",
]


def documents(spark):
    rows = [(i * 3, x, 0, "f") for i, x in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int, file string").repartition(3)


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def whole(name: str, text: str | None) -> list[int]:
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_packed_pieces_hold_every_token_once(spark):
    rows = packing.packed_documents(documents(spark), tokenizer_file("byte_bpe_50k.json"), capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(ODD):
        ids, at = [*whole("byte_bpe_50k.json", text), 0], 0
        parts = sorted(by_doc[i * 3], key=lambda r: r.piece)
        assert [p.piece for p in parts] == list(range(-(-len(ids) // 256)))
        for p in parts:
            assert (p.start, p.ids_crc32) == (at, crc(ids[at : at + p.length]))
            at += p.length
        assert at == len(ids) and all(p.length == 256 for p in parts[1:])
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 30), min_size=1, max_size=20))
def test_a_plan_holds_all_pieces_in_few_sequences(counts):
    found = packing.plan(counts, 50, nodes=500)
    used = Counter()
    for sizes, times in found:
        assert times > 0 and sum(a * n for a, n in sizes.items()) <= 50
        used.update({a: n * times for a, n in sizes.items()})
    assert used == counts
    assert sum(t for _, t in found) <= sum(t for _, t in packing.plan(counts, 50, nodes=0))


def test_search_beats_best_fit():
    # best fit puts 5 with 4 and leaves 3 and 3 without partners of their size
    counts = {5: 1, 4: 2, 3: 1, 2: 2}
    assert sum(t for _, t in packing.plan(counts, 10)) == 2


def fewest(sizes: list[int], capacity: int) -> int:
    """The least number of sequences, from the best packing of every subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        ways = []
        for i, size in enumerate(sizes):
            if subset >> i & 1:
                n, full = best[subset ^ (1 << i)]
                ways.append((n, full + size) if full + size <= capacity else (n + 1, size))
        best.append(min(ways))
    return best[-1][0]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
@example([18, 16, 9, 7, 4, 4])
def test_small_packings_are_the_best_possible(sizes):
    assert sum(t for _, t in packing.plan(Counter(sizes), 30)) == fewest(sizes, 30)


def test_packing_nothing(spark):
    assert packing.packed_documents(documents(spark).limit(0), tokenizer_file("byte_bpe_50k.json")).collect() == []


def test_id_files_return_what_was_written(spark):
    name = "word_bpe_49k.json"
    rows = idfile.stored_ids(spark, documents(spark), tokenizer_file(name), 49_408, 1).collect()
    start = 0
    for r, text in zip(sorted(rows, key=lambda r: r.doc_id), ODD, strict=True):
        ids = [*whole(name, text), 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    assert idfile.stored_ids(spark, documents(spark).limit(0), tokenizer_file(name), 49_408, 1).collect() == []


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31])
def test_ids_of_any_width_are_read_from_any_place(spark, bits):
    rng = np.random.default_rng(bits)
    parts = [rng.integers(0, 1 << bits, n, dtype=np.uint32) for n in (0, 5, idfile.BLOCK_IDS, 3, 2 * idfile.BLOCK_IDS + 9)]
    folder = new_folder(spark, "widths")
    from tidemark.llm.storage import create_file

    name, out = create_file(folder, "x", ".ids")
    writer = idfile.Writer(out, bits)
    for i, x in enumerate(parts):
        writer.add(i, x)
    writer.close()
    reader, flat = idfile.Reader(open_file(folder, name)), np.concatenate(parts)
    assert all((a == b).all() for (_, a), b in zip(reader.documents(), parts, strict=True))
    for a, b in ((0, 0), (3, 9), (idfile.BLOCK_IDS - 2, idfile.BLOCK_IDS + 7), (len(flat) - 1, len(flat))):
        assert (reader.ids(a, b) == flat[a:b]).all()


def test_archives_store_equal_pages_once(spark):
    long, odd = "<p>é</p>" * 200, "<b>" + "x" * 990
    rows = [(1, "u1", long), (5, "u 5", long), (3, None, long), (5, "u 5", long), (2, "u2", odd), (4, "u4", odd), (6, "", None), (7, "v", "")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, file string")
    got = warc.archived_pages(spark, df.repartition(2)).collect()
    assert len(got) == len(rows)
    html_of = {r[0]: (r[2] or "").encode() for r in rows}
    for r in got:
        data = html_of[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 5) if r.page_id in (1, 3) else ("response", None))
    assert warc.archived_pages(spark, df.limit(0)).collect() == []


def test_any_reader_can_unpack_an_archive(spark):
    page = "<p>é</p>\r\n\r\n" * 200
    df = spark.createDataFrame([(1, "http://a.org/x y", page), (2, None, page), (3, None, None)], "page_id long, url string, html string")
    folder = new_folder(spark, "archives")
    names = {r.file for r in warc.write_archives(warc.with_originals(df.coalesce(1)), folder).collect()}
    kinds = Counter()
    for name in names:
        packed = open_file(folder, name).read()
        data = zstandard.ZstdDecompressor().stream_reader(packed, read_across_frames=True).read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            version, *fields = head.decode().split("\r\n")
            field = dict(x.split(": ", 1) for x in fields)
            size = int(field["Content-Length"])
            assert version == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n"
            assert {"WARC-Record-ID", "WARC-Date", "WARC-Type", "WARC-Target-URI"} <= set(field)
            dt.datetime.strptime(field["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ")
            kinds[field["WARC-Type"]] += 1
            if field["WARC-Type"] == "revisit":
                assert size == 0 and field["WARC-Profile"].endswith("/identical-payload-digest")
            else:
                reply = HTTPResponse(mock.Mock(makefile=lambda *_: io.BytesIO(rest[:size])))
                reply.begin()
                body = reply.read()
                assert body.decode() in (page, "")
                assert field["WARC-Payload-Digest"] == f"sha1:{hashlib.sha1(body).hexdigest()}"
            data = rest[size + 4 :]
    assert kinds == {"response": 2, "revisit": 1}


ARTICLE = """<html><head><title>t</title></head><body class="has-sidebar"><header>site</header><nav><li>menu</nav>
<div class="ad">buy</div><article><h1>Head &amp; line</h1><p>one<br>two <b>thr</b>ee<p>four <!-- no --> five
<aside>side</aside><script>if (a < b) "</p>"</script><ul><li>x<li>y</ul><div id="comments"><p>reader</p></div></article>
<footer>foot</footer></body></html>"""
