"""Benchmark items that occur in documents, up to a budget of edits.

An item with a budget of k edits is cut into k + 1 pieces. Wherever the item occurs with at most k edits, one piece is
left whole, so exact hits of the pieces find every candidate place. A bit-parallel edit distance then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.llm.arrow_text import slices
from drivefleet.sources.tables import read_table

EDIT_PERCENT = 5
LEAST_CHARS = 32
BLOCK_BYTES = 8 << 20
LINE_MARKS = str.maketrans("\n\r\t", "   ")


def folded(text: str) -> str:
    """Lower case, with line ends and tabs as spaces."""
    return text.lower().translate(LINE_MARKS)


def pieces(text: str, percent: int = EDIT_PERCENT) -> tuple[int, list[tuple[int, str]]]:
    """The edit budget of ``text``, and one piece more than that with their places."""
    budget = len(text) * percent // 100
    cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
    return budget, [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """(edits, end) of the part of ``text`` closest to ``pattern``, the first of equal ones, by Myers' bit vectors."""
    last, full = 1 << (len(pattern) - 1), (1 << len(pattern)) - 1
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    plus, minus, score = full, 0, len(pattern)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        match = masks.get(c, 0)
        across = (((match & plus) + plus) ^ plus) | match
        up = minus | (full & ~(across | plus))
        down = plus & across
        score += bool(up & last) - bool(down & last)
        up, down = (up << 1) & full, (down << 1) & full
        match |= minus
        plus = down | (full & ~(match | up))
        minus = up & match
        best = min(best, (score, end))
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on before ``start`` or after ``end``."""
    before, after = text[start - 1 : start] if start else "", text[end : end + 1]
    return not (before.isalnum() and text[start].isalnum() or after.isalnum() and text[end - 1].isalnum())


class ItemFinder:
    """Finds the items of ``items`` (id, folded text) in folded texts."""

    def __init__(self, items: list[tuple[int, str]], percent: int = EDIT_PERCENT):
        self.items = items
        self.budgets = []
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(items):
            budget, parts = pieces(text, percent if len(text) >= LEAST_CHARS else 0)
            self.budgets.append(budget)
            for at, part in parts:
                places.setdefault(part, []).append((k, at + len(part)))
        self.automaton = ahocorasick.Automaton()
        for part, where in places.items():
            self.automaton.add_word(part, where)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of the first place of each item that is close enough, in order of item and place."""
        tried: set[tuple[int, int]] = set()
        found: dict[int, tuple[int, int, int]] = {}
        for end, where in self.automaton.iter(text):
            for k, after in where:
                start = end + 1 - after
                if len(self.items[k][1]) < LEAST_CHARS and not stands_alone(text, start, end + 1):
                    continue
                if k in found or (k, start) in tried:
                    continue
                tried.add((k, start))
                item, budget = self.items[k][1], self.budgets[k]
                if text.startswith(item, max(start, 0)) and start >= 0:
                    found[k] = (start, start + len(item), 0)
                    continue
                low = max(start - budget, 0)
                edits, stop = best_match(item, text[low : start + len(item) + budget])
                if edits <= budget:
                    back, length = best_match(item[::-1], text[max(low + stop - len(item) - budget, 0) : low + stop][::-1])
                    found[k] = (low + stop - length, low + stop, edits)
        return [(self.items[k][0], *found[k]) for k in sorted(found)]


def item_blocks(items: DataFrame, key: str, text: str, limit: int = BLOCK_BYTES, least: int = 1) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``limit`` bytes, folded; items with under ``least`` characters are left out."""
    long = items.where((F.length(F.trim(text)) > 0) & (F.length(text) >= least) & F.col(key).isNotNull()).select(key, text).distinct()
    size = long.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = -(-size // limit)
    for block in range(blocks):
        own = long.where(F.pmod(F.xxhash64(key, text), F.lit(blocks)) == block)
        yield sorted((r[0], folded(r[1])) for r in own.collect())


def leaks(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", percent: int = EDIT_PERCENT
) -> DataFrame:
    """(key, item, start, end, edits) for each item that occurs in a document with edits of at most ``percent``.

    Only the first place of an item in a document is given. ``items`` has the columns ``item`` and ``text``; it is
    searched in blocks of bounded size, each over all documents. Null and empty texts hold nothing. Items with under 32
    characters are found where they stand whole and without edits between other words. ``start`` and ``end`` are places in
    the text in lower case, which is longer than the text where that has letters like ``İ``. Repeated rows of ``docs`` give
    repeated results.
    """
    kind, item_kind = docs.schema[key].dataType.simpleString(), items.schema[item].dataType.simpleString()
    schema = f"`{key}` {kind}, `{item}` {item_kind}, start long, end long, edits long"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, item, "text"):

        def run(batches: Iterator[pa.RecordBatch], block: list = block) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block, percent)
            for batch in slices(batches):
                found = [(i, *hit) for i, x in enumerate(batch.column(1)) if x.is_valid for hit in finder.find(folded(x.as_py()))]
                if found:
                    row, *columns = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), *map(pa.array, columns)], [key, item, "start", "end", "edits"]
                    )

        result = result.unionByName(docs.select(key, text).mapInArrow(run, schema))
    return result


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", percent: int = EDIT_PERCENT) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no item of 32 characters or more occurs.

    Shorter items are no evidence of a leak by themselves. Rows with a null text stay.
    """
    for block in item_blocks(items, "item_id", "text", least=LEAST_CHARS):
        place = docs.columns.index(text)

        def run(batches: Iterator[pa.RecordBatch], block: list = block, place: int = place) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block, percent)
            for batch in slices(batches, place):
                clean = [not (x.is_valid and finder.find(folded(x.as_py()))) for x in batch.column(place)]
                yield batch.filter(pa.array(np.array(clean, bool)))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
