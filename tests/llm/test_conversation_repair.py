"""Conversation repair against a plain search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import os
import re

import pytest

from drivefleet.llm.conversation_repair import audited, conversation_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]], list[int]]:
    """Cost, least audit, repaired turns and counts of faults, by searching the edits in order of cost and audit."""
    faults, seen = [], set()
    for role, text in turns:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, place, last, kept = heapq.heappop(heap)
        if (place, last) in done:
            continue
        done.add((place, last))
        if place == len(turns) and last in ("", "a"):
            return cost, audit, list(kept), [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        name = {"u": "user", "a": "assistant"}[NEXT[last]]
        heapq.heappush(heap, (cost + 5, audit + "I", place, NEXT[last], (*kept, (name, ""))))
        if place < len(turns):
            role, text = turns[place]
            heapq.heappush(heap, (cost + 2, audit + "D", place + 1, last, kept))
            if faults[place] not in ("blank", "duplicate"):
                extra = 5 * (faults[place] == "truncated")
                heapq.heappush(heap, (cost + extra + 1, audit + "R", place + 1, NEXT[last], (*kept, (name, text))))
                if role[0] == NEXT[last] or role[0] == "s" and last == "":
                    heapq.heappush(heap, (cost + extra, audit + "K", place + 1, role[0], (*kept, (role, text))))


def compare(spark, rows, root_ids) -> None:
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(i,) for i in root_ids], "conv_id long")
    found = {r.conv_id: r for r in conversation_report(df, ids).collect()}
    assert found.keys() == set(root_ids)
    texts = {}
    for r in repaired_turns(df, audited(df)).orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv in found:
        own = [(turn, role or " ", " " if text is None else text) for c, turn, role, text, _ in rows if c == conv]
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        cost, audit, kept, counts = cheapest([t[1:] for t in own])
        turns = [t[0] for t in own if t[0] is not None]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert tuple(found[conv]) == (conv, gaps, *counts, illegal, cost, audit, digest), own
        assert texts.get(conv, []) == kept


def test_hand_made_conversations(spark):
    """The chat turns are made up for the test: every short mix of roles and faults, long ones, nulls and ties."""
    rows, kinds = [], [("system", "Be kind."), ("user", "Hi."), ("assistant", "Yes!"), ("user", "cut off"), ("tool", "ok."), (None, None)]
    for conv in range(6**4):
        picked = [kinds[conv // 6**k % 6] for k in range(4)][: 1 + conv % 4]
        rows += [(conv, None if conv % 11 == 0 else 2 * k, role, text and text * (1 + k * (conv % 2)), "x") for k, (role, text) in enumerate(picked)]
    rows += [(5000, k % 700, ("user", "assistant")[k % 3 == 1], f"Turn {k}." if k % 5 else "and", "x") for k in range(900)]
    compare(spark, rows, [*range(6**4), 5000, 9999])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conversations_of_a_data_folder(spark, folder):
    turns = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "conversations.parquet"))
    rows = [(r.conv_id, r.turn, r.role, r.text, "x") for r in turns.where("crc32(cast(concat(conv_id, coalesce(turn, 7)) AS binary)) % 5 > 0").collect()]
    compare(spark, rows, sorted({r[0] for r in rows}))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_report(empty, empty).count() == 0
    assert repaired_turns(empty, audited(empty)).count() == 0
