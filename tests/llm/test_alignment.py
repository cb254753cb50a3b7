"""Tokens of two tokenizers against a plain comparison of their byte offsets."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import alignment
from tidemark.llm.tokens import tokenizer_file

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def ends(sizes: list[int]) -> list[int]:
    return np.cumsum(sizes).tolist()


def brute(texts: dict) -> dict:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one, two = Tokenizer.from_file(tokenizer_file(A)), SentencePieceProcessor(model_file=tokenizer_file(B))
    one.encode_special_tokens = True
    groups, links = {}, {}
    for k, text in texts.items():
        groups[k], links[k] = ("", 0, 0), []
        if not text:
            continue
        a, b = one.encode(" " + text, add_special_tokens=False), two.encode(text)
        spelt = b"".join(bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, two.id_to_piece(i)) for i in b))
        if spelt != (" " + text).encode():
            continue
        ids, ea = a.ids, ends([len(t) for t in a.tokens])  # a byte-level token has a character per byte
        eb = ends([1 if two.is_byte(i) else len(two.id_to_piece(i).replace("▁", " ").encode()) for i in b])
        at_a, at_b, out, i, j = dict(zip(ea, range(len(ea)))), dict(zip(eb, range(len(eb)))), [], 0, 0
        for end in sorted(set(ea) & set(eb)):
            x, y = at_a[end] + 1, at_b[end] + 1
            out.append(",".join(map(str, ids[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links[k].append((ids[x - 1], b[y - 1]))
            i, j = x, y
        groups[k] = (";".join(out), len(ids), len(b))
    n = Counter(x for own in links.values() for x in own)
    most = defaultdict(int)
    for (_, b_id), count in n.items():
        most[b_id] = max(most[b_id], count)
    return {
        k: (na, nb, len(links[k]), len(links[k]), sum(n[x] == most[x[1]] for x in links[k]), sum(n[x] for x in links[k]),
            hashlib.sha256(text.encode()).hexdigest() if text else "")
        for k, (text, na, nb) in groups.items()
    }


@pytest.fixture(scope="module")
def texts(spark, odd):
    rng = random.Random(3)
    parts = ["the", "café", " ", "  ", "\n", "ﬁ", "don't", "日本語", "1234", "<|endoftext|>", "<s>", "…", "\t", "x" * 40, "naïve", "é", " ", "🙂", "."]
    made = {k: "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 30))) for k in range(300)}
    made |= {1000: None, 1001: "", 1002: " ", 1003: "a ▁ b", 1004: "the cat " * 20_000, 1005: "the", 1006: "the", 1007: "   "}
    given = spark.read.parquet(f"{odd}/documents.parquet").limit(200).collect()
    return made | {2000 + i: r.text for i, r in enumerate(given)}


@pytest.mark.parametrize("docs_per_block", [1 << 16, 64])
def test_alignment_equals_a_plain_comparison(spark, texts, docs_per_block, monkeypatch):
    if docs_per_block < 1 << 16:
        monkeypatch.setattr(alignment, "BLOCK_LINKS", 500)
    df = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, block string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.aligned(df, tokenizer_file(A), tokenizer_file(B)).collect()}
    assert got == brute(texts)


def test_groups_are_written_out(spark):
    df = spark.createDataFrame([(1, "the cat"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r.groups for r in alignment.token_groups(df, tokenizer_file(A), tokenizer_file(B)).collect()}
    assert got[1].count("|") == got[1].count(";") + 1 and got[2] == ""


def test_bitmaps_keep_their_numbers():
    rng = np.random.default_rng(1)
    sets = [np.sort(rng.choice(1 << 16, n, replace=False)) for n in (0, 1, 4095, 4096, 30_000, 3)]
    docs, own = alignment.members(pa.array([alignment.bitmap(x) for x in sets], pa.binary()))
    assert all(np.array_equal(np.sort(docs[own == i]), x) for i, x in enumerate(sets))


def test_nothing_to_align(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.aligned(df, tokenizer_file(A), tokenizer_file(B)).collect() == []
