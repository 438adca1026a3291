"""Ranked full-text search of all documents for each of a set of items.

Documents are first reduced to bags: how often they hold each term that any item has. Documents with equal bags and equal
length norms form a class and have equal scores for every item, so each class is scored once and its members are listed by
ascending key afterwards. Only a class's first members can be among the best, so no more of them are ever gathered.

Terms are runs of digits, letters A to Z in either case, and all characters beyond ASCII. With N documents that hold a term,
L terms in all of them and n in one, the norm of a document is ``10 + 90 * n * N div L``. A term that occurs in df of them
weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, and adds that times ``10^9 * tf div (1000 * tf + 8 * norm)`` where it
occurs tf times.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivefleet.llm.arrow_text import slices
from drivefleet.llm.tables import stored
from drivefleet.sources.tables import read_table

BEST = 10
BLOCK_BYTES = 8 << 20
GROUP_TERMS = 4_096
CELLS = 8 << 20
# Bytes of terms in lower case; every other byte parts terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(TERM_BYTES).split()


def item_blocks(items: DataFrame, item: str, text: str, limit: int = BLOCK_BYTES) -> Iterator[dict]:
    """The terms of each item, in blocks of items with about ``limit`` bytes of text. Rows with one id are one item."""
    own = items.select(F.col(item).alias("item"), F.col(text).cast("binary").alias("text")).dropna().distinct()
    blocks = -(-(own.agg(F.sum(F.length("text"))).first()[0] or 0) // limit)
    for block in range(blocks):
        found: dict = {}
        for row in own.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            found.setdefault(row["item"], set()).update(terms(bytes(row["text"])))
        yield {key: words for key, words in found.items() if words}


def bags(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """(doc, n, terms, counts) of each document that holds a term: how many, and those of the vocabulary in its order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, sizes, codes, counts = [], [], [], []
            for i, own in enumerate(batch.column(1).cast(pa.large_binary()).to_pylist()):
                if own and (words := terms(own)):
                    bag = Counter(words)
                    held = sorted((vocabulary[word], bag[word]) for word in bag.keys() & vocabulary.keys())
                    row.append(i)
                    sizes.append(len(words))
                    codes.append([code for code, _ in held])
                    counts.append([count for _, count in held])
            lists = pa.list_(pa.int32())
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(sizes, pa.int64()), pa.array(codes, lists), pa.array(counts, lists)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "terms", "counts"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(run, "doc long, n long, terms array<int>, counts array<int>")


def bag_classes(found: DataFrame, documents: int, length: int, best: int = BEST) -> DataFrame:
    """(norm, terms, counts, docs) of each class of equal bags and norms, with its ``best`` smallest keys in order.

    The hash is compared first and the bags themselves settle it. Each task passes on no more than ``best`` members of a
    class, so a bag that a third of all documents share is no hot key.
    """
    norm = F.expr(f"10 + 90L * n * {documents}L div {max(length, 1)}L")
    rows = found.where("doc IS NOT NULL AND size(terms) > 0").select("doc", norm.alias("norm"), "terms", "counts")
    alike = ["hash", "norm", "terms", "counts"]
    rows = rows.withColumn("hash", F.xxhash64("norm", "terms", "counts"))
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy(*alike).orderBy("doc"))).where(F.col("place") <= best)
    return first.groupBy(*alike).agg(F.sort_array(F.collect_list("doc")).alias("docs")).drop("hash")


def _groups(items: list[np.ndarray]) -> list[tuple[int, int, np.ndarray]]:
    """Runs of items (from, to) whose distinct terms are at most ``GROUP_TERMS``, or one item, with those terms."""
    groups, start, held = [], 0, set()
    for k, own in enumerate(items):
        if k > start and len(held | set(own.tolist())) > GROUP_TERMS:
            groups.append((start, k, np.array(sorted(held))))
            start, held = k, set()
        held |= set(own.tolist())
    return [*groups, (start, len(items), np.array(sorted(held)))] if items else []


def scored(classes: DataFrame, items: list[np.ndarray], weights: np.ndarray, best: int = BEST) -> DataFrame:
    """(item, score, docs) for the best classes of each task and item; ``items`` holds the term codes of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _groups(items)
        rows = max(1, CELLS // max([1, *(len(own) for *_, own in groups)]))
        top: list[list[tuple[int, int, list[int]]]] = [[] for _ in items]
        for whole in batches:
            for batch in (whole.slice(start, rows) for start in range(0, whole.num_rows, rows)):
                norm, codes, counts, docs = batch.columns
                place = np.repeat(np.arange(batch.num_rows), np.diff(codes.offsets.to_numpy()))
                code, count = codes.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                value = weights[code] * (10**9 * count // (1000 * count + 8 * norm.to_numpy()[place]))
                first = docs.flatten().to_numpy()[(docs.offsets.to_numpy() - docs.offsets[0].as_py())[:-1]]
                for start, stop, held in groups:
                    at = np.minimum(np.searchsorted(held, code), len(held) - 1)
                    own = held[at] == code
                    table = np.zeros((len(held), batch.num_rows), np.int64)
                    table[at[own], place[own]] = value[own]
                    for k in range(start, stop):
                        score = table[np.searchsorted(held, items[k])].sum(axis=0)
                        least = -top[k][-1][0] if len(top[k]) == best else 1
                        near = np.flatnonzero(score >= max(least, 1))
                        near = near[np.lexsort((first[near], -score[near]))[:best]]
                        if len(near):
                            top[k] = sorted([*top[k], *((-int(score[i]), int(first[i]), docs[i].as_py()) for i in near)])[:best]
        flat = [(k, -score, members) for k, own in enumerate(top) for score, _, members in own]
        item, score, members = zip(*flat) if flat else ((), (), ())
        columns = [pa.array(item, pa.int32()), pa.array(score, pa.int64()), pa.array(members, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "score", "docs"])

    return classes.select("norm", "terms", "counts", "docs").mapInArrow(run, "item int, score long, docs array<long>")


def search(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", best: int = BEST
) -> DataFrame:
    """(item, rank, key, score): the ``best`` documents with a score above 0 for each item, equal scores by ascending key.

    ``key`` is an integer column. Items are searched in blocks of bounded size, each against all documents. Items and
    documents with a null or no term find nothing; a document without key counts in the statistics but isn't listed.
    Repeated rows of ``docs`` are documents of their own.
    """
    spark, kind = docs.sparkSession, items.schema[item].dataType
    result = spark.createDataFrame([], f"`{item}` {kind.simpleString()}, rank int, `{key}` long, score long")
    for block in item_blocks(items, item, item_text):
        names = sorted(block)
        vocabulary = {word: code for code, word in enumerate(sorted(set().union(*block.values())))}
        found = stored(bags(docs, vocabulary, key, text), "bags")
        documents, length = found.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary), np.int64)
        for code, df in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[code] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        codes = [np.array(sorted(vocabulary[word] for word in block[name])) for name in names]
        hits = scored(bag_classes(found, documents, length, best), codes, weights, best)
        hits = hits.select("item", "score", F.explode("docs").alias("doc"))
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        ids = spark.createDataFrame(list(enumerate(names)), f"item int, name {kind.simpleString()}")
        result = result.union(ranked.join(ids, "item").select("name", "rank", "doc", "score"))
    return result


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
