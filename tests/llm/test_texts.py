"""Operators that clean and compare texts, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import decontaminate, licenses, lines, neardup, quality, repeats
from tidemark.llm.lines import aligned
from tidemark.llm.text import bytes_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, n bigint, line string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(n)]
    return " ".join(w + ("\n" if i % 17 == 16 else "") for i, w in enumerate(words))


@pytest.fixture(scope="module")
def texts():
    base, other = prose(1, 300), prose(2, 260)
    edited = base.split(" ")
    edited[40], edited[200] = "changed", "words"
    return {
        1: base, 2: other, 3: base, 4: " ".join(edited), 5: prose(3, 80) + "\n" + other[300:900] + "\n" + prose(4, 50),
        6: None, 7: "", 8: " \n\t ", 9: "one two", 10: "One TWO", 11: "same line here\n" * 40, 12: "a" * 700,
        13: prose(5, 6000), 14: "x|y #tag $5 <b> & *", 15: other.upper(),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns ``n`` and ``line`` clash with names that the operators use inside."""
    return spark.createDataFrame([(k, v, "s", k, "x") for k, v in texts.items()], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def brute_repeats(texts: dict, length: int) -> dict:
    data = {k: (v or "").encode() for k, v in texts.items()}
    n = Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    out = {}
    for k, t in data.items():
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if n[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(t, gone) if not g)
        out[k] = (len(t), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("kinds", [2000, 0])
def test_repeated_strings_equal_brute_force(docs, texts, kinds, monkeypatch):
    monkeypatch.setattr(repeats, "INDEX_KINDS", kinds)
    rows = repeats.without_repeated_strings(docs, 200).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == brute_repeats(texts, 200)


@pytest.mark.parametrize("seed", range(20))
def test_match_lengths_equal_brute_force_with_zero_bytes(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 40, 6)
    strings = [bytes(rng.integers(0, 3, n, dtype=np.uint8)) for n in sizes]
    group = np.sort(rng.integers(0, 3, 6))
    found = repeats.match_lengths(np.frombuffer(b"".join(strings), np.uint8), np.repeat(np.cumsum(sizes), sizes), np.repeat(group, sizes))
    suffixes = [(g, s[i:]) for g, s in zip(group, strings) for i in range(len(s))]
    want = [
        max(len(os.path.commonprefix([a, b])) if g == h and i != j else 0 for j, (h, b) in enumerate(suffixes))
        for i, (g, a) in enumerate(suffixes)
    ]
    assert found.tolist() == want


def test_repeated_strings_of_nothing(nothing):
    assert repeats.without_repeated_strings(nothing).collect() == []


def shingles(text: str | None, size: int) -> set:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_groups(texts: dict, size: int) -> dict:
    sets = {k: shingles(v, size) for k, v in texts.items()}
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {k: (len(sets[k]), root[k], root[k] == k) for k in sets}


def test_near_duplicates_equal_brute_force(docs, texts):
    rows = neardup.near_duplicates(docs, 4, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == brute_groups(texts, 4)


def test_near_duplicates_follow_chains(spark):
    """Each version differs a little from the one before, the last one a lot from the first."""
    words, made = prose(9, 400).split(), {}
    for k in range(12):
        made[k] = " ".join(words)
        for i in range(5):
            words[(k * 33 + i * 6) % 400] = f"new{k}x{i}"
    df = spark.createDataFrame([(k, v, "s", k, "x") for k, v in made.items()], DOCS)
    rows = neardup.near_duplicates(df, 4, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == brute_groups(made, 4)


def test_near_copies_of_one_original_that_differ_from_each_other(spark, monkeypatch):
    """Made-up copies: each has 9 words of the original changed, at places of its own."""
    monkeypatch.setattr(neardup, "BLOCK", 50)
    rng, words = random.Random(4), prose(41, 450).split()
    made = {500: " ".join(words)}
    for k in [*range(500), *range(501, 1001)]:
        copy = list(words)
        for i in rng.sample(range(0, 450, 5), 9):
            copy[i] = f"new{k}x{i}"
        made[k] = " ".join(copy)
    df = spark.createDataFrame([(k, v, "s", k, "x") for k, v in made.items()], DOCS)
    assert {r.component_id for r in neardup.near_duplicates(df).collect()} == {0}


def test_similar_sets_that_are_not_connected_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 3)
    rng, sets = random.Random(5), {}
    for k in range(90):
        base = range(k % 4 * 30, k % 4 * 30 + rng.randint(20, 30))
        sets[k] = sorted({x if rng.random() > 0.06 else rng.randint(200, 260) for x in base})
    roots = {k: k % 7 if k % 3 else 0 for k in range(7, 60)}
    df = spark.createDataFrame(list(sets.items()), "doc_id long, shingles array<long>")
    got = neardup.open_pairs(df, spark.createDataFrame(list(roots.items()), "node long, root long"), 80).collect()
    found = {(r.a, r.b) for r in got}
    apart = {(a, b) for a in sets for b in sets if b < a and roots.get(a, a) != roots.get(b, b)}
    similar = {(a, b) for a, b in apart if 100 * len({*sets[a]} & {*sets[b]}) >= 80 * len({*sets[a]} | {*sets[b]})}
    assert len(got) == len(found) and similar and similar <= found <= apart


def test_copies_that_differ_too_much_form_no_pairs(spark):
    """Every set has 80 numbers in common with all others and 20 of its own."""
    sets = [(k, [*range(80), *range(1000 + 20 * k, 1020 + 20 * k)]) for k in range(300)]
    df = spark.createDataFrame(sets, "doc_id long, shingles array<long>")
    assert neardup.open_pairs(df, spark.createDataFrame([], "node long, root long"), 80).count() == 0


def test_near_duplicates_of_nothing(nothing):
    assert neardup.near_duplicates(nothing).collect() == []


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in neardup.components(path).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_quality_statistics_equal_brute_force(docs, texts):
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert set(rows) == set(texts)
    for k, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        n = Counter(zip(words, words[1:], words[2:]))
        again = {i + j for i in range(len(words) - 2) if n[tuple(words[i : i + 3])] > 1 for j in range(3)}
        real = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        r = rows[k]
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        symbols = sum(c in "#*$%&|<>" for c in text)
        assert got == (len(words), sum(map(len, words)), symbols, len(real) - len(set(real)), len(again), failed)
        assert not (r.kept and failed)


def test_a_bad_source_goes_as_a_whole(spark, nothing):
    rows = [(s * 1000 + i, "short" if s == 0 and i else prose(s * 99 + i, 60), f"s{s}", 0, "") for s in range(6) for i in range(40)]
    rows.append((9999, prose(7, 60), None, 0, ""))
    kept = {r.doc_id for r in quality.judge(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert kept == {r[0] for r in rows if r[2] != "s0"}
    assert quality.judge(nothing).collect() == []


def test_aligned_keeps_order_and_finds_blocks():
    assert aligned([1, 2, 3, 4, 5], [9, 2, 3, 8, 5]) == [(1, 1), (2, 2), (4, 4)]
    assert aligned([], [1]) == []
    rng = random.Random(3)
    for _ in range(100):
        a, b = ([rng.randint(0, 9) for _ in range(rng.randint(0, 14))] for _ in range(2))
        pairs = aligned(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_repeated_lines_leave_the_later_document(spark, nothing):
    shared = "a passage of more than ten words that two documents have in common\nand its second line"
    rows = [
        (1, f"first\n{shared}\nlast", "s", 1, "x"), (2, f"intro\n\n{shared}\noutro", "s", 1, "x"), (3, shared, "s", 1, "x"),
        (4, None, "s", 1, "x"), (5, "", "s", 1, "x"), (6, "own text\nown text", "s", 1, "x"), (6, "own text\nown text", "s", 1, "x"),
    ]
    got = lines.without_repeats(spark.createDataFrame(rows, DOCS))
    assert got.columns == ["doc_id", "text", "source", "n", "line", "n_lines", "n_removed"]
    assert sorted((r.doc_id, r.text or "", r.n_lines, r.n_removed) for r in got.collect()) == [
        (1, rows[0][1], 4, 0), (2, "intro\n\noutro", 5, 2), (3, "", 2, 2), (4, "", 0, 0), (5, "", 1, 0),
        (6, "own text\nown text", 2, 0), (6, "own text\nown text", 2, 0),
    ]
    assert lines.without_repeats(nothing).collect() == []


def test_passages_of_short_lines_go_at_any_number_of_copies(spark):
    verse = "roses are red\nviolets are blue\n\nsugar is sweet\nand so are you"
    rows = [(k, f"own{k} {prose(k, 12)}\n{verse}\nthe end\nlast{k} line", "s", 1, "x") for k in range(30)]
    rows += [(k, f"the end\nonly{k} here", "s", 1, "x") for k in (50, 51)]
    got = lines.without_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.n_removed for r in got} == {0: 0, **dict.fromkeys(range(1, 30), 6), 50: 0, 51: 0}


def test_moved_and_repeated_passages_leave_the_later_document(spark):
    a, b, c = (f"{prose(k, 16)}\n{prose(k + 9, 5)}" for k in (61, 62, 63))
    texts = [f"{a}\nx\n{b}\ny\n{b}\nz\n{c}", f"new\n{c}\nown\n{b}\nmore\n{a}\n\n{b}\nwords\n{a}\nend"]
    got = lines.without_repeats(spark.createDataFrame([(k, v, "s", 1, "x") for k, v in enumerate(texts)], DOCS)).collect()
    assert {r.doc_id: r.text for r in got} == {0: texts[0], 1: "new\nown\nmore\n\nwords\nend"}


def test_benchmark_passages_are_found_with_edits(spark, nothing):
    passage = prose(21, 40).replace("\n", "")
    edited = passage[:60] + "XY" + passage[62:120] + passage[122:]
    rows = [
        (1, prose(22, 90) + passage + prose(23, 30), "", 0, ""), (2, "é " * 50 + edited.upper(), "", 0, ""),
        (3, prose(24, 400), "", 0, ""), (4, None, "", 0, ""), (5, passage[:100], "", 0, ""), (6, passage.replace(" ", " \n "), "", 0, ""),
        (7, f"{passage} and {passage}", "", 0, ""),
    ]
    benchmark = spark.createDataFrame([(7, passage, 1), (8, None, 1), (9, "tiny", 1)], "item_id long, text string, edits int")
    got = sorted(map(tuple, decontaminate.contaminated(spark.createDataFrame(rows, DOCS), benchmark).collect()))
    assert [(r[0], r[1]) for r in got] == [(1, 7), (2, 7), (6, 7), (7, 7), (7, 7)]
    a, b = got[0][3:]
    assert rows[0][1][a:b] == passage and got[0][2] == 0
    assert 0 < got[1][2] <= 8 and rows[1][1][got[1][3] : got[1][4]].lower()[:50] == passage[:50].lower()
    assert decontaminate.contaminated(nothing, benchmark).collect() == []
    assert decontaminate.contaminated(spark.createDataFrame(rows, DOCS), benchmark.limit(0)).collect() == []


@pytest.mark.parametrize("length", [12, 25, 34, 45, 233])
def test_benchmark_passages_may_have_a_tenth_edited(length):
    """Made-up edits, evenly spread, which leave the fewest grams."""
    passage = prose(51, 60).replace("\n", "")[:length].strip().ljust(length, "h")
    n = length // 10
    for extra, found in ((0, 1), (1, 0)):
        edited = list(passage)
        for k in range(n + extra):
            edited[(2 * k + 1) * length // (2 * (n + extra))] = "#"
        codes, edges, _ = decontaminate.letters(*bytes_of(pa.array([prose(52, 50) + "".join(edited) + prose(53, 50)])))
        sizes = (decontaminate.GRAM, decontaminate.SHORT_GRAM)
        got = [x for size in sizes for x in decontaminate.Passages([(1, passage)], 0.1, size).find(codes, edges)]
        assert [x[2] for x in got] == [n] * found


def test_license_notices_are_found_whole_and_edited(spark, nothing):
    mit = licenses.NOTICES["MIT"].replace("free of charge", "without any charge").replace(" to ", "\n* to ")
    rows = [
        (1, prose(31, 200) + "\n" + mit + "\n" + prose(32, 99)), (2, "RELEASED under the 'MIT' license"), (3, prose(33, 100)),
        (4, None), (5, ""), (6, "license license license"), (7, prose(34, 30) + " Licensed under CC BY-NC 4.0."),
    ]
    df = spark.createDataFrame([(*r, "", 0, "") for r in rows], DOCS)
    got = sorted((r.doc_id, r.license) for r in licenses.license_notices(df).collect())
    assert got == [(1, "MIT"), (2, "MIT line"), (7, "CC-BY-NC-4.0 line")]
    assert licenses.license_notices(nothing).collect() == []
    with pytest.raises(ValueError, match="fewer than 5"):
        licenses.license_notices(df, {"short": "MIT License"})


def test_each_license_is_told_from_its_relatives(spark):
    """Every notice inside a text, across the borders of sections, gives itself and no relative."""
    names = sorted(licenses.NOTICES)
    rows = [(i, prose(50 + i, 480 + 7 * i) + "\n" + licenses.NOTICES[x] + "\n" + prose(90 + i, 700)) for i, x in enumerate(names)]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {(names[r.doc_id], r.license) for r in found}
    assert got == {(x, x) for x in names} | {("Apache-2.0", "Apache-2.0 line")}
    for r in found:
        assert r.contained == 1 and abs(r.at_word - (480 + 7 * r.doc_id)) < 60


def test_notices_of_a_very_long_text(spark):
    text = "\n".join([prose(7, 60_000), licenses.NOTICES["EPL-2.0"], prose(8, 60_000), licenses.NOTICES["LGPL-2.1-or-later"]])
    df = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert sorted(r.license for r in licenses.license_notices(df).collect()) == ["EPL-2.0", "LGPL-2.1-or-later"]
