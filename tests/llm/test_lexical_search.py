"""Ranked search against a plain scoring of every document for every item."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from drivefleet.llm import lexical_search
from drivefleet.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]]) -> set[tuple[int, int, int, int]]:
    bags = [(doc, Counter(TERM.findall((text or "").translate(UPPER)))) for doc, text in docs]
    bags = [(doc, bag) for doc, bag in bags if bag]
    n, total = len(bags), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    wanted: dict[int, set[str]] = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(TERM.findall((text or "").translate(UPPER)))
    found = set()
    for item, words in wanted.items():
        scores = []
        for doc, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in words & bag.keys())
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)}
    return found


@pytest.mark.parametrize("block,group,cells", [(8 << 20, 4096, 8 << 20), (300, 8, 64)])
def test_search_of_made_up_documents(spark, monkeypatch, block, group, cells):
    """Nulls, empty and very long texts, many equal documents, other alphabets and items with one id; large and small blocks."""
    monkeypatch.setattr(lexical_search.item_blocks, "__defaults__", (block,))
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", group)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    docs = [(i, ("Red fox, Ärger 9x", "red_fox red", "FOX é x", "dog " * (i % 5 + 1) + "fox")[i % 4]) for i in range(200)]
    docs += [(300, None), (301, ""), (302, " .,; "), (303, "fox " * 50_000 + "red"), (304, "ärger Ärger"), (305, "unrelated words only")]
    items = [(1, "The red FOX!"), (2, "ärger"), (2, "9X dog"), (3, None), (4, ""), (5, "missing"), (6, " ".join(f"w{i}" for i in range(40)) + " dog dog")]
    df = spark.createDataFrame([(d, t, "clash", 1) for d, t in docs], "doc_id long, text string, item string, score int").repartition(5)
    wanted = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    rows = [tuple(r) for r in search(df, wanted).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == ranked(docs, items)
    assert search(df.limit(0), wanted).count() == search(df, wanted.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_of_a_data_folder(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    tables = [[tuple(r) for r in spark.read.parquet(f"{root}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert {tuple(r) for r in lexical_search.benchmark_search(spark, root).collect()} == ranked(*tables)
