"""Exact join of documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

1. Screen: shingles are dealt over partitions by hash, packed, and counted there. A document that shares under 80
   percent of its shingles with the rest of the corpus has no link. The others get back the shingles they share.
   Shingles that a sample shows to be common are known to be shared, so they need not meet in one partition.
2. The documents left are grouped by equal sets; one document stands for each group.
3. Shingles are ordered rarest first. Two similar sets share a shingle of their prefixes, so these meet by shingle.
4. In each meeting, all first pair with the document that has the fewest shingles of its own. Only documents that this
   leaves in different components pair with each other. Large groups of near copies thus cost about one pair for each
   copy, not all pairs.
5. Length, position and suffix filters drop pairs that cannot reach the threshold; each pair left is verified once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.llm.arrow_text import mix64, packed, pieces_of, slices, split_words, unpacked
from drivefleet.llm.components import connected_components
from drivefleet.llm.tables import stored
from drivefleet.sources.tables import read_table

SHINGLE = 5
PERCENT = 80
SKETCH_BITS = 512
BUCKET_BYTES = 16 << 20
# The sample for common shingles: one document in SAMPLE_PART, at most about SAMPLE_ROWS of them.
SAMPLE_PART = 20
SAMPLE_ROWS = 100_000
COMMON_DOCS = 20
MOST_COMMON = 1_000_000


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (shingle hash, row) pairs of the texts, sorted by hash; texts with fewer words give one shingle."""
    words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    names = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False), categorize=False)
    hashes = names[words.code]
    starts = np.concatenate([[0], np.cumsum(words.counts)[:-1]])
    found, rows = [], []
    for length in range(1, size + 1):
        if length < size:
            row = np.flatnonzero(words.counts == length)
            first = starts[row]
        else:
            first = np.arange(max(len(hashes) - size + 1, 0))
            first = first[words.doc[first] == words.doc[first + size - 1]]
            row = words.doc[first]
        value = np.full(len(first), length, np.uint64)
        for k in range(length):
            value = value * np.uint64(0x9E3779B97F4A7C15) + hashes[first + k]
        found.append(mix64(value))
        rows.append(row.astype(np.int32))
    value, row = np.concatenate(found), np.concatenate(rows)
    order = np.argsort(value, kind="stable")
    value, row = value[order], row[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[fresh], row[fresh]


def common_shingles(docs: DataFrame, key: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of shingles that COMMON_DOCS or more sampled documents have, in order, and how many have each.

    A common shingle that the sample misses, or that is not among the MOST_COMMON, costs time but changes no result.
    """
    part = max(SAMPLE_PART, docs.count() // SAMPLE_ROWS)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            value, seen = np.unique(shingles(batch.column(1))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(seen)], ["value", "seen"])

    some = docs.select(key, text).where(F.pmod(F.xxhash64(key), F.lit(part)) == 0)
    counted = some.mapInArrow(held, "value long, seen long").groupBy("value").agg(F.sum("seen").alias("seen"))
    most = counted.where(F.col("seen") >= COMMON_DOCS).orderBy(F.desc("seen"), "value").limit(MOST_COMMON).toArrow()
    value, seen = (most[c].to_numpy() for c in ("value", "seen"))
    order = np.argsort(value.view(np.uint64))
    return value.view(np.uint64)[order], seen[order].astype(np.uint32)


def shared_shingles(docs: DataFrame, key: str, text: str, percent: int = PERCENT) -> DataFrame:
    """(key, n, shared, parts) for every document with words: its distinct shingles, and how many another document has too.

    ``parts`` holds the shared shingles and how many documents have each, packed; it is null for a document that has
    too few of them for any link.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(24, size // BUCKET_BYTES)
    keyed = docs.select(F.col(key).cast("long"), text).where(F.col(key).isNotNull())
    common, seen = common_shingles(keyed, key, text)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            value, row = shingles(batch.column(1))
            spot = np.searchsorted(common, value)
            often = np.append(common, np.uint64(0))[spot] == value
            often &= spot < len(common)
            known = row[often], spot[often]
            value, row = value[~often], row[~often]
            place = (value >> np.uint64(24)) * np.uint64(buckets)
            bucket, low = place >> np.uint64(40), place >> np.uint64(8)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts))
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            parts = [(b, row[cuts[b] : cuts[b + 1]], low[cuts[b] : cuts[b + 1]]) for b in full.tolist()]
            if len(known[0]):
                # Common shingles need no partner, so a bucket below zero takes those of any documents.
                parts.append((-1 - int(ids[0]) % buckets, *known))
            held, rows = [], []
            for _, own, _ in parts:
                there = np.bincount(own, minlength=len(ids)) > 0
                held.append(ids[there].tobytes())
                rows.append(packed((np.cumsum(there) - 1)[own]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([b for b, _, _ in parts], pa.int32()),
                    pa.array(held, pa.binary()),
                    pa.array(rows, pa.binary()),
                    pa.array([packed(x) for _, _, x in parts], pa.binary()),
                ],
                ["bucket", "docs", "row", "low"],
            )

    def count(table: pa.Table) -> pa.Table:
        docs_of = [np.frombuffer(x.as_py(), "<i8") for x in table.column("docs")]
        low = np.concatenate([unpacked(x.as_py()) for x in table.column("low")])
        base = np.cumsum([0, *map(len, docs_of)])
        row = np.concatenate([unpacked(x.as_py()) + b for x, b in zip(table.column("row"), base)]).astype(np.int32)
        n = np.bincount(row, minlength=base[-1])
        bucket = table.column("bucket")[0].as_py()
        order = np.argsort(low)
        if bucket < 0:
            # All come after the shingles that were counted, and their numbers are places in the list of common ones.
            bucket, sets = -1, seen[low[order]] + np.uint32(1 << 31)
        else:
            ranked = low[order]
            first = np.ones(len(low), bool)
            first[1:] = ranked[1:] != ranked[:-1]
            sizes = np.diff(np.append(np.flatnonzero(first), len(low))).astype(np.uint32)
            sets = np.repeat(sizes, sizes)
            order, sets = order[sets > 1], sets[sets > 1]
        by_row = np.argsort(row[order], kind="stable")
        low, sets, row = low[order[by_row]], sets[by_row], row[order[by_row]]
        ends = np.searchsorted(row, np.arange(base[-1] + 1))
        some = np.flatnonzero(n)
        pairs = np.stack([low.astype("<u4"), sets.astype("<u4")], axis=1)
        return pa.table({
            key: np.concatenate(docs_of)[some],
            "n": n[some],
            "shared": np.diff(ends)[some],
            "bucket": pa.array(np.full(len(some), bucket, np.int32)),
            "pairs": pa.array([pairs[a:b].tobytes() for a, b in zip(ends[some], ends[some + 1])], pa.binary()),
        })

    dealt = keyed.mapInArrow(deal, "bucket int, docs binary, row binary, low binary")
    counted = dealt.groupBy("bucket").applyInArrow(count, f"`{key}` long, n long, shared long, bucket int, pairs binary")
    held = F.when(F.col("shared") > 0, F.struct("bucket", "pairs"))
    whole = counted.groupBy(key).agg(
        F.sum("n").alias("n"), F.sum("shared").alias("shared"), F.collect_list(held).alias("parts")
    )
    return whole.withColumn("parts", F.when(100 * F.col("shared") >= percent * F.col("n"), F.col("parts")))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared shingles of each document (doc, n, parts), rarest first, with a parity sketch and two sums that tell equal sets.

    A shingle is its bucket and the 32 bits within it. Bit k of the sketch is the parity of the shingles of class k.
    """
    for batch in (piece for whole in batches for piece in pieces_of(whole, 8 * whole.column(1).to_numpy())):
        rows = []
        for doc, n, parts in zip(*(c.to_pylist() for c in batch.columns)):
            pairs = [np.frombuffer(p["pairs"], "<u4").reshape(-1, 2) for p in parts]
            high = np.repeat(np.array([p["bucket"] for p in parts], np.int64), [len(p) for p in pairs])
            low, sets = np.concatenate(pairs).astype(np.int64).T
            gram = high << 32 | low
            gram, place = np.unique(gram, return_index=True)
            gram = gram[np.argsort(sets[place], kind="stable")]
            mixed = mix64(gram)
            odd = np.bincount((mixed % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
            marks = mixed.sum(), mix64(~gram).sum()
            rows.append((
                doc, n, len(gram), gram, np.packbits(odd.astype(np.uint8)).view(np.int64), *(int(m.view(np.int64)) for m in marks)
            ))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc", "n", "shared", "grams", "sketch", "mark", "mark2"])


def _enough(overlap: Column, total: Column, percent: int) -> Column:
    """Whether an intersection of ``overlap`` reaches the threshold for two sets of ``total`` shingles together."""
    return overlap * (100 + percent) >= total * percent


def _could_link(a: str, b: str, percent: int) -> Column:
    """Length, position and suffix filters for two rows of prefixes that hold the same shingle.

    The suffix filter bounds the shingles that only one set has: each can change one bit of the parity sketch.
    """
    n1, n2, i, j = (F.col(f"{x}.{c}") for c in ("n", "pos") for x in (a, b))
    most = F.least(i, j) + 1 + F.least(n1 - i - 1, n2 - j - 1)
    changed = F.zip_with(f"{a}.sketch", f"{b}.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(changed, F.lit(0), lambda s, x: s + x)
    alone = n1 - F.col(f"{a}.shared") + n2 - F.col(f"{b}.shared")
    return (
        (100 * F.least(n1, n2) >= percent * F.greatest(n1, n2))
        & _enough(most, n1 + n2, percent)
        & _enough((n1 + n2 - alone - apart) / 2, n1 + n2, percent)
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose whole sets are similar enough."""
    left = sets.select(F.col("doc").alias("a"), F.struct("n", "grams").alias("x"))
    right = sets.select(F.col("doc").alias("b"), F.struct("n", "grams").alias("y"))
    common = F.size(F.array_intersect("x.grams", "y.grams"))
    return pairs.join(left, "a").join(right, "b").where(_enough(common, F.col("x.n") + F.col("y.n"), percent)).select("a", "b")


def rare_first_prefixes(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(gram, doc, n, shared, sketch, pos): the shingles by which similar sets must meet.

    ``pos`` is the place in the order by rarity. Shingles that no other document has come first in it; they take up
    places, but no set meets another by them.
    """
    alone = F.col("n") - F.col("shared")
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    met = F.slice("grams", F.lit(1), F.greatest(prefix - alone, F.lit(0)).cast("int"))
    placed = sets.select("doc", "n", "shared", "sketch", F.posexplode(met).alias("place", "gram"))
    return placed.select("gram", "doc", "n", "shared", "sketch", (F.col("place") + alone).alias("pos"))


def similar_pairs(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(a, b) links that connect every two similar sets of ``sets``, directly or through others.

    ``sets`` holds different sets. All links between different components are searched; a link inside a component that
    other links already connect may be left out.
    """
    prefixes = stored(rare_first_prefixes(sets, percent), "prefixes")
    own = F.struct((1 - F.col("shared") / F.col("n")).alias("own"), "doc", "n", "shared", "sketch", "pos")
    hubs = prefixes.groupBy("gram").agg(F.min(own).alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    met = prefixes.alias("p").join(hubs.select("gram", "hub.*").alias("h"), "gram").where("p.doc <> h.doc")
    first = met.where(_could_link("p", "h", percent)).select(
        F.least("p.doc", "h.doc").alias("a"), F.greatest("p.doc", "h.doc").alias("b")
    )
    links = stored(_verified(first.distinct(), sets, percent), "links")
    labels = connected_components(links).withColumnRenamed("node", "doc")
    labelled = prefixes.join(labels, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    split = labelled.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_ = stored(labelled.join(split.where("low < high").select("gram"), "gram", "left_semi"), "open")
    rest = open_.alias("p").join(open_.alias("q"), "gram").where("p.component < q.component")
    rest = rest.where(_could_link("p", "q", percent)).select(
        F.least("p.doc", "q.doc").alias("a"), F.greatest("p.doc", "q.doc").alias("b")
    )
    return links.unionByName(_verified(rest.distinct(), sets, percent))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    Documents link when their sets of five-word shingles have a Jaccard similarity of at least ``percent``; the
    component is the smallest key that the links reach. A null or blank text has no shingles and no links. Rows with
    equal keys count as one document: all get the same component, and their shingle counts add up. A null key gives
    null results. Other columns of ``docs`` are not read.
    """
    counts = stored(shared_shingles(docs, key, text, percent), "shared")
    maybe = counts.where("parts is not null and shared > 0").select(F.col(key).alias("doc"), "n", "parts")
    sets = stored(
        maybe.mapInArrow(
            _sets, "doc long, n long, shared long, grams array<long>, sketch array<long>, mark long, mark2 long"
        ),
        "sets",
    )
    # Only a set without a shingle of its own can equal another.
    whole = sets.where("shared = n").select("doc", "mark", "mark2", "n")
    same = whole.groupBy("mark", "mark2", "n").agg(F.min("doc").alias("first"), F.count("*").alias("sets"))
    twins = whole.join(same.where("sets > 1"), ["mark", "mark2", "n"]).where("doc <> first").select("doc", "first")
    twins = stored(twins, "twins")
    different = stored(sets.join(twins, "doc", "left_anti").drop("mark", "mark2"), "different")
    labels = connected_components(similar_pairs(different, percent)).withColumnRenamed("node", "first")
    copies = twins.join(labels, "first", "left").select("doc", F.coalesce("component", "first").alias("component_id"))
    found = copies.unionByName(labels.toDF("doc", "component_id"))
    found = counts.select(key, "n").join(found.withColumnRenamed("doc", key), key, "left")
    return docs.select(key).join(found, key, "left").select(
        key,
        F.when(F.col(key).isNotNull(), F.coalesce("n", F.lit(0))).cast("long").alias("n_shingles"),
        F.coalesce("component_id", key).cast("long").alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs``, with all their columns, without those that a similar document with a smaller key stands for.

    Of rows with equal key and text one stays. Rows with a null key are compared with no others.
    """
    groups = similar_groups(docs, key, text, percent)
    others = groups.where(F.col("component_id") != F.col(key)).select(key)
    return docs.join(others, key, "left_anti").select(docs.columns).dropDuplicates([key, text])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(read_table(spark, root, "documents"))
