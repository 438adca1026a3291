"""Corpus operators on small made-up texts, against plain-Python versions of the same rules."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from drivefleet.llm import benchmark_leaks, language_id, packing, quality_rules, repeated_text, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n long, shared string"
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(n))


def texts() -> list[str | None]:
    """Null, blank, short, repeated, near-copied, multi-line and very long texts."""
    base = words(1, 120)
    near = base.split()
    near[60] = "changed"
    far = list(near)
    for k in range(0, 120, 9):
        far[k] = f"other{k}"
    return [
        None, "", " \n\t ", "one", "One", "one two three", base, base, " ".join(near), base.upper(), " ".join(far),
        "same line here\n" * 40, "a b c " * 60, "## || $$ %%\n" * 9 + base, LONG, LONG + " tail", "1234 5678 !!", words(2, 25),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, 1, "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_quality_counts(docs, empty):
    found = by_id(quality_rules.judge(docs))
    for i, text in enumerate(texts()):
        text = text or ""
        w = WORD.findall(text)
        runs = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        covered = {j for k in range(len(w) - 7) if runs[tuple(w[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i])[1:6] == want
        assert found[i].base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (found[i].kept and found[i].base_failed)
    assert found[6].kept and not found[9].kept  # prose stays, the same in capitals goes
    assert quality_rules.judge(empty).count() == 0


@pytest.mark.parametrize("sample", [0, 5, 10_000])
def test_order_of_rules_changes_no_verdict(sample):
    prose = words(3, 60)
    odd = {
        "shouting": prose.upper(), "symbol_heavy": "## && word " * 9, "repeated_lines": "one line\n" * 9,
        "one_word_text": "word " * 9 + prose[:20], "few_letters": "12 34 five " * 9,
        "only_bullets": "- first thing\n* second one\n- third of them", "cut_off_lines": "it began...\nand then…\nthe end",
    }
    batch = pa.array([prose, *odd.values()])
    for rule in quality_rules.RULES:
        assert rule.rejects(batch)[1 + list(odd).index(rule.name)] and not rule.rejects(batch)[0]
    cascade = quality_rules.Cascade(sample=sample)
    for _ in range(3):
        assert cascade.passing(batch).tolist() == [True] + [False] * len(odd)


@pytest.mark.parametrize("common", [False, True])
def test_similar_documents_match_all_pairs(docs, empty, monkeypatch, common):
    if common:  # every shared shingle then counts as a common one
        monkeypatch.setattr(similar_documents, "SAMPLE_PART", 1)
        monkeypatch.setattr(similar_documents, "COMMON_DOCS", 2)
    sets, group = {}, {}
    for i, text in enumerate(texts()):
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
        group[i] = i
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(similar_documents.similar_groups(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = similar_documents.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert similar_documents.similar_groups(empty).count() == 0


def test_repeated_text_matches_every_window(spark, docs, empty):
    tail = words(5, 200)
    more = [tail[:400], "x" + tail[:400] + "y", tail[:399], "ab" * 450, "é" * 300, tail]
    rows = [(i, t) for i, t in enumerate([*texts()[:14], *more])]
    raw = {i: (t or "").encode() for i, t in rows}
    seen = Counter(x[k : k + 400] for x in raw.values() for k in range(len(x) - 399))
    found = by_id(repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, x in raw.items():
        gone = np.zeros(len(x), bool)
        for k in range(len(x) - 399):
            if seen[x[k : k + 400]] > 1:
                gone[k : k + 400] = True
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0, append=0)).tolist()
        assert bytes(found[i].kept) == np.frombuffer(x, np.uint8)[~gone].tobytes()
        assert [tuple(s) for s in found[i].spans] == list(zip(edges[::2], edges[1::2]))
    assert repeated_text.without_repeats(empty).count() == 0


def test_strings_sent_twice_are_enough():
    rng = np.random.default_rng(3)
    sent, memory = Counter(), np.arange(1, 65, dtype=np.uint64)
    seen = Counter()
    for _ in range(50):
        strings = rng.zipf(1.3, 200).astype(np.uint64)
        settled = repeated_text.enough_sent(strings, memory)
        sent.update(strings[~settled].tolist())
        seen.update(strings.tolist())
    assert all(sent[x] >= min(n, 2) for x, n in seen.items())
    assert sent[1] < seen[1] / 10


def test_passage_of_every_document_goes(spark):
    passage = words(8, 120)[:450]
    rows = [(i, f"{words(100 + i, 300)} {passage} {words(900 + i, 20)}") for i in range(400)]
    raw = [t.encode() for _, t in rows]
    seen = Counter(x[k : k + 400] for x in raw for k in range(len(x) - 399))
    found = repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(2))
    for r in found.collect():
        x = raw[r.doc_id]
        starts = [k for k in range(len(x) - 399) if seen[x[k : k + 400]] > 1]
        assert passage.encode() in x[starts[0] : starts[-1] + 400]
        assert [tuple(s) for s in r.spans] == [(starts[0], starts[-1] + 400)]


def test_packing_keeps_every_token(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    plain = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(docs, path)).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for i, text in enumerate(texts()):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 2048):
            part = np.array(ids[k : k + 2048], "<u4")
            found = pieces.pop((i, k // 2048))
            assert (found.start, found.length, bytes(found.ids)) == (k, len(part), part.tobytes())
    assert not pieces
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert len(ends) <= packing.least_sequences(np.array([r.length for r in rows])) + 1
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_language_of_held_out_texts(spark, empty):
    parts = {"aa": ["ba", "lo", "mi", "tan"], "bb": ["xu", "ke", "zor", "pf"]}
    rng = random.Random(3)
    rows = []
    for i in range(300):
        lang = rng.choice(["aa", "bb"])
        rows.append((i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(12)), lang, 1, None))
    rows += [(300, None, "aa", 1, None), (301, "12 34 !", "aa", 1, None), (302, words(1, 5), None, 1, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    model = language_id.train(df.where("doc_id % 3 <> 1"))
    found = by_id(language_id.identify(df, model))
    held = [r for r in rows[:300] if r[0] % 3 == 1]
    assert sum(found[r[0]].lang_pred == r[2] for r in held) >= 0.99 * len(held)
    assert found[300].lang_pred == found[301].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.in_known_language(df, model).count() == 301
    nothing = language_id.train(empty)
    assert {r.lang_pred for r in language_id.identify(df, nothing).collect()} == {"und"}


def test_language_with_a_single_document(spark):
    letters = "abcdefghij"
    common = ["".join(letters[i // 10**k % 10] for k in range(5)) for i in range(70_000)]
    rows = [(i, " ".join(common[i * 700 : i * 700 + 700] * 2), "aa", 1, None) for i in range(100)]
    rows.append((100, "zuv wyx zzu vyw", "zz", 1, None))
    df = spark.createDataFrame(rows, SCHEMA)
    found = by_id(language_id.identify(df, language_id.train(df)))
    assert {i: r.lang_pred for i, r in found.items()} == {r[0]: r[2] for r in rows}


def test_leaks_up_to_the_edit_budget(spark, empty):
    item = words(7, 40)[:200]
    edited = item[:50] + "#" + item[51:120] + item[123:]
    distant = "".join(c if k % 9 else "#" for k, c in enumerate(item))
    rows = [f"before {item} after", f"before {edited} after", f"before {distant} after", None, "", item.upper()]
    df = spark.createDataFrame([(i, t, "en", 1, "") for i, t in enumerate(rows)], SCHEMA)
    items = spark.createDataFrame([(1, item), (2, "short"), (3, None), (1, item)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.start, r.edits) for r in benchmark_leaks.leaks(df, items).collect()}
    assert found == {0: (1, 7, 0), 1: (1, 7, 4), 5: (1, 0, 0)}
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(df, items).collect()) == [2, 3, 4]
    assert benchmark_leaks.leaks(empty, items).count() == 0


def test_edit_distance_matches_a_table():
    rng = random.Random(4)
    for _ in range(60):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last, row = row, [row[0] + 1]
            for k, y in enumerate(b):
                row.append(min(last[k] + (x != y), last[k + 1] + 1, row[k] + 1))
        assert benchmark_leaks.best_match(a, b)[0] == min(row)
