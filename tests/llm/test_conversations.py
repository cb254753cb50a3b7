"""Repair of conversations against a search over all repairs. All chats are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tidemark.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def cheapest(roles: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cost and edits by a search over prefixes of repairs, the cheapest and then the least first."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(roles) and state in ("", "a"):
            return cost, audit
        due = "a" if state == "u" else "u"
        if len(audit) < len(roles) + 4:
            heapq.heappush(heap, (cost + 5, audit + "I", i, due))
        if i < len(roles):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state))
            if faults[i] in (None, "truncated"):
                more = 5 if faults[i] else 0
                heapq.heappush(heap, (cost + 1 + more, audit + "R", i + 1, due))
                initial = roles[i][:1]
                if initial == due or (initial == "s" and state == ""):
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, initial))
    raise AssertionError("no repair")


def brute(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    roles, texts, faults, seen = [r[1] or "" for r in rows], [r[2] or "" for r in rows], [], set()
    for role, text in zip(roles, texts):
        seen_now = (role, text) in seen
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not solid else "duplicate" if seen_now else None if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit = cheapest(roles, faults)
    out, i, state = [], 0, ""
    for edit in audit:
        due = "assistant" if state == "u" else "user"
        if edit != "D":
            role = roles[i] if edit == "K" else due
            out.append(f"{role}:{'' if edit == 'I' else texts[i]}")
            state = role[:1]
        i += edit != "I"
    turns = {r[0] for r in rows if r[0] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum((a or " ")[:1] + (b or " ")[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def chat(rng: random.Random, n: int) -> list[tuple]:
    rows, turn = [], 0
    for _ in range(n):
        role = rng.choice(["user", "assistant"] * 3 + ["system", "tool", None]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
        text = rng.choice(["", " \t", None, "Again.", "Again?"]) if rng.random() < 0.2 else f"Word {rng.random()}{rng.choice('.!? ,')}"
        rows.append((turn if rng.random() < 0.97 else None, role, text))
        turn += rng.choice([0, 1, 1, 1, 1, 3])
    return rows


def reports(spark, chats: dict) -> dict:
    rows = [(k, *r, "x") for k, v in chats.items() for r in v]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(k,) for k in chats], "conv_id long")
    return {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns, ids).collect()}


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(7)
    made = {k: chat(rng, rng.choice([0, 1, 2, 3, 5, 8, 13])) for k in range(400)}
    made[500] = [(3, "user", "Hello. " * 50_000)] * 3
    made[501] = [(None, None, None)] * 4
    made[502] = [(0, "system", "Be kind.")]
    return made


def test_repairs_equal_a_search_over_all_repairs(spark, chats):
    got = reports(spark, chats)
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {k: brute(v) if v else empty for k, v in chats.items()}


@pytest.mark.parametrize("bits", [0, 2, 5])
def test_chunks_of_long_conversations_agree(spark, bits, monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK_BITS", bits)
    rng = random.Random(bits)
    made = {1: chat(rng, 60), 2: chat(rng, 9), 3: [(i, "user", f"no end {i}") for i in range(12)]}
    assert reports(spark, made) == {k: brute(v) for k, v in made.items()}


def test_nothing_to_repair(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(turns, turns).collect() == []
    assert conversations.repaired(turns).collect() == []


def test_repaired_rows_hold_the_texts(spark):
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "assistant", "Hi.", "x"), (1, 2, "assistant", "Yes.", "x"), (1, 3, "user", "Bye.", "x")]
    got = conversations.repaired(spark.createDataFrame(rows, SCHEMA)).orderBy("place", "step").collect()
    assert [(r.edit, r.new_role, r.new_text) for r in got] == [
        ("K", "system", "Be kind."), ("R", "user", "Hi."), ("K", "assistant", "Yes."), ("D", None, None),
    ]
