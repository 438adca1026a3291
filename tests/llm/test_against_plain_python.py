"""Archive conversion, the URL model and benchmark search against plain-Python versions of the same rules.

All addresses and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from drivefleet.llm import benchmark_leaks, url_filter, web_archives

HEADS = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc_file(version: int, pages: list[tuple[int, str]]) -> bytes:
    between = "" if version == 1 else " 200 - - 0 x.arc"
    about = f"{version} 0 test\n{HEADS[version]}\n"
    parts = [f"filedesc://x.arc 0.0.0.0 20240102030405 text/plain{between} {len(about)}\n{about}".encode()]
    for page, html in pages:
        body = f"HTTP/1.1 200 OK\r\nX-Page-Id: {page}\r\n\r\n{html}".encode()
        parts.append(f"http://example.org/{page} 192.0.2.1 20240102030405 text/html{between} {len(body)}\n".encode() + body)
    return b"\n".join(parts) + b"\n"


def test_archives_of_both_versions_round_trip(spark):
    """Copies within and across files, empty and very long payloads, line ends inside them, and other alphabets."""
    bodies = ["", "same é text", "a\n\nhttp://example.org/ 1 2 3 4\r\n\r\nb", "x" * 500_000, "same é text", "", "once"]
    pages = {k: bodies[k % 7] if k % 7 < 6 else f"once {k}" for k in range(60)}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for number in range(4):
        data = arc_file(1 + number % 2, [(k, html) for k, html in pages.items() if k % 4 == number])
        with open(os.path.join(folder, f"{number}.arc" + ".gz" * (number > 1)), "wb") as file:
            file.write(gzip.compress(data) if number > 1 else data)
    found = {r.page_id: tuple(r)[1:] for r in web_archives.converted_pages(spark, folder).collect()}
    assert found.keys() == pages.keys()
    for page, html in pages.items():
        first = min(k for k, other in pages.items() if other == html)
        sha1 = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert found[page] == (len(html.encode()), sha1, *(("response", None) if first == page else ("revisit", first)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_url_model_of_a_data_folder(spark, folder):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "pages.parquet"))
    urls = {r.page_id: r.url or "" for r in pages.collect()}
    found = {r.page_id: r for r in url_filter.judged(pages).collect()}
    assert found.keys() == urls.keys()
    texts = {p: found[p].host + found[p].path + "?" * ("?" in u.split("#")[0]) + u.split("#")[0].partition("?")[2] for p, u in urls.items()}
    rows = spark.createDataFrame(list(texts.items()), "page long, text string").withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(5)))
    held_out = {r.page for r in rows.where("fold = 0").collect()}
    counts = {"allow": Counter(), "block": Counter()}
    for page, text in texts.items():
        if found[page].rule and page not in held_out:
            padded = "^^^^" + text
            for i in range(4, len(padded)):
                counts[found[page].verdict].update(("context", padded[i - k : i]) for k in range(5))
                counts[found[page].verdict].update(("gram", padded[i - k : i + 1]) for k in range(5))

    def ratio(text: str) -> float:
        padded, total = "^^^^" + text, 0.0
        for i in range(4, len(padded)):
            for sign, verdict in ((1, "allow"), (-1, "block")):
                chance = 1 / 64
                for k in range(5):
                    chance = (counts[verdict]["gram", padded[i - k : i + 1]] + 2 * chance) / (counts[verdict]["context", padded[i - k : i]] + 2)
                total += sign * math.log(chance)
        return total / max(len(text), 1)

    verdicts = set()
    for page, row in found.items():
        if row.rule is None:
            assert row.log_ratio == pytest.approx(ratio(texts[page]), abs=1e-9)
            verdicts.add((row.verdict, row.log_ratio))
    assert max([r for v, r in verdicts if v == "block"], default=-9) < min(r for v, r in verdicts if v == "allow")


def test_leaks_against_every_place(spark):
    """Every item is compared with every document in full; short items only count as whole words."""
    rng = random.Random(5)
    items = [(k, "".join(rng.choices("abc de", k=40 + 9 * k)).strip() + "!") for k in range(12)] + [(90, "who, me?"), (91, "42")]
    docs = []
    for k in range(160):
        text = list(items[k % 12][1])
        for _ in range(k % 7):
            text[rng.randrange(len(text))] = rng.choice(["", "#", "xy"])
        docs.append((k, "".join(rng.choices("abc de", k=60)) + "".join(text) + "".join(rng.choices("abc de", k=30))))
    docs += [(200, "So: who, me? Yes"), (201, "xwho, me? 142 420"), (202, "It is 42."), (203, "42")]
    found = {
        (r.doc_id, r.item_id): r.edits
        for r in benchmark_leaks.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    }
    wanted = {(200, 90), (202, 91), (203, 91)}
    for doc, text in docs:
        for item, pattern in items[:12]:
            row = [0] * (len(text) + 1)
            for i, c in enumerate(pattern, 1):
                last, row[0] = row[0], i
                for j, other in enumerate(text, 1):
                    last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != other))
            if min(row) <= len(pattern) * 5 // 100:
                wanted.add((doc, item))
    assert found.keys() == wanted and len(wanted) > 60
