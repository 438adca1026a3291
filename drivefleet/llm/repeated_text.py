"""Removal of byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere else. Two rounds of keys decide it:

1. Anchors: of every ``LENGTH`` bytes, the part of ``ANCHOR`` bytes with the smallest hash. Equal strings have equal
   anchors, so a string whose anchor occurs only once in the corpus is not repeated. That settles most of the text.
2. Strings: for every start that is left, a 64-bit hash of the whole string, dealt over partitions by its value. A task
   sends a string that it meets again and again only a few times: two are enough to show every other task that it repeats.

Equal texts are handled once: a text of ``LENGTH`` bytes or more that occurs twice is removed whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.llm.arrow_text import packed, slices, unpacked
from drivefleet.llm.tables import stored
from drivefleet.sources.tables import read_table

LENGTH = 400
ANCHOR = 100
PART_STARTS = 1 << 17
BUCKET_BYTES = 32 << 20
SENT_SLOTS = 1 << 20
COMMON_SHARE = 1000
SPANS = "array<struct<start:bigint,end:bigint>>"
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


# Numbers for the 256 byte values, and the powers by which places are weighted and brought back.
VALUES = np.random.default_rng(1).integers(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
RAISED = _powers(BASE, 4 * PART_STARTS)
LOWERED = _powers(pow(BASE, -1, 2**64), 4 * PART_STARTS)


def window_hashes(raw: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """A hash of every string of each of ``sizes`` bytes in ``raw`` (at most four times PART_STARTS bytes)."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(VALUES[raw] * RAISED[: len(raw)], out=sums[1:])
    found = []
    for size in sizes:
        value = (sums[size:] - sums[:-size]) * LOWERED[: len(sums) - size]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
        found.append(value)
    return found


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbours, from running minima within blocks of that size."""
    blocks = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, size)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: len(values) - size + 1], left[size - 1 : len(values)])


def parts(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(raw, start, row, place): bytes to hash at once, and for each whole string in them its start there, its text and
    its place in the text. A long text comes in parts that overlap by ``LENGTH - 1`` bytes, short ones come together."""
    group, size = [], 0
    for row, text in enumerate(texts):
        for place in range(0, len(text) - LENGTH + 1, PART_STARTS):
            piece = text[place : place + PART_STARTS + LENGTH - 1]
            if size + len(piece) > 2 * PART_STARTS and group:
                yield _joined(group)
                group, size = [], 0
            group.append((row, place, piece))
            size += len(piece)
    if group:
        yield _joined(group)


def _joined(group: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(piece) for _, _, piece in group])
    starts = sizes - LENGTH + 1
    within = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
    raw = np.frombuffer(b"".join(piece for _, _, piece in group), np.uint8)
    row, place = (np.repeat(np.array([g[k] for g in group]), starts) for k in (0, 1))
    return raw, np.repeat(np.cumsum(sizes) - sizes, starts) + within, row, place + within


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(blob, anchor, place) of every anchor; where several equal parts are smallest, each is an anchor."""
    reach = LENGTH - ANCHOR
    for batch in slices(batches):
        for raw, start, row, place in parts(batch.column(1).to_pylist()):
            (value,) = window_hashes(raw, ANCHOR)
            least = np.zeros(len(value) + reach, np.uint64)
            least[start + reach] = sliding_least(value, reach + 1)[start]
            chosen = np.flatnonzero(~sliding_least(~least, reach + 1)[: len(value)] == value)
            owner = np.minimum(np.searchsorted(start, chosen, side="right") - 1, len(start) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row[owner])),
                    pa.array(value[chosen].view(np.int64)),
                    pa.array(place[owner] + chosen - start[owner]),
                ],
                ["blob", "anchor", "place"],
            )


def enough_sent(strings: np.ndarray, sent: np.ndarray) -> np.ndarray:
    """Which of ``strings`` need not be sent, as two equal ones were sent before or are sent now.

    ``sent`` remembers strings that were sent twice, one in each slot. A forgotten string is merely sent again.
    """
    slot = (strings % np.uint64(len(sent))).astype(np.int64)
    known = sent[slot] == strings
    order = np.argsort(strings, kind="stable")
    ranked = strings[order]
    third = np.zeros(len(strings), bool)
    third[order[2:]] = ranked[2:] == ranked[:-2]
    second = order[1:][ranked[1:] == ranked[:-1]]
    sent[slot[second]] = strings[second]
    return known | third


def repeated_starts(texts: DataFrame, buckets: int) -> DataFrame:
    """(blob, places) of strings that start elsewhere too, for ``texts`` (blob, text, anchors) with anchors held twice.

    ``places`` is a list of packed numbers. Each bucket holds one range of string hashes, whatever text they are from.
    Buckets below zero hold starts of strings that are known to repeat.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every slot starts with a number that belongs to the next one, so it equals no string.
        sent = np.arange(1, SENT_SLOTS + 1, dtype=np.uint64)
        for batch in slices(batches):
            known = [np.sort(np.frombuffer(x.as_py(), ">u8").astype(np.uint64)) for x in batch.column(2)]
            for raw, start, row, place in parts(batch.column(1).to_pylist()):
                part, whole = window_hashes(raw, ANCHOR, LENGTH)
                least, whole = sliding_least(part, LENGTH - ANCHOR + 1)[start], whole[start]
                cuts = np.flatnonzero(np.diff(row, prepend=-1))
                left = np.concatenate([np.isin(least[a:b], known[row[a]]) for a, b in zip(cuts, [*cuts[1:], len(row)])])
                whole, row, place = whole[left], row[left], place[left]
                bucket = ((whole >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                settled = enough_sent(whole, sent)
                if settled.any():
                    bucket[settled] = -1 - bucket[settled][0]
                order = np.argsort(bucket, kind="stable")
                bucket, whole, row, place = bucket[order], whole[order], row[order], place[order]
                full, begins = np.unique(bucket, return_index=True)
                cuts = list(zip(begins, [*begins[1:], len(bucket)]))
                ids = [np.unique(row[a:b], return_counts=True) for a, b in cuts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(full, pa.int32()),
                        pa.array([batch.column(0).take(pa.array(i)).to_pylist() for i, _ in ids], pa.list_(pa.binary())),
                        pa.array([n for _, n in ids], pa.list_(pa.int64())),
                        pa.array([packed(np.diff(place[a:b], prepend=0)) for a, b in cuts], pa.binary()),
                        pa.array([whole[a:b].tobytes() if n >= 0 else b"" for n, (a, b) in zip(full, cuts)], pa.binary()),
                    ],
                    ["bucket", "blobs", "counts", "places", "strings"],
                )

    def match(table: pa.Table) -> pa.Table:
        strings = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["strings"]])
        places = np.concatenate([np.cumsum(unpacked(x.as_py()).astype("<i4"), dtype="<i4") for x in table["places"]])
        order = np.argsort(strings)
        same = strings[order[1:]] == strings[order[:-1]]
        again = np.full(len(places), table["bucket"][0].as_py() < 0)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        ends = np.cumsum(np.concatenate([[0], table["counts"].combine_chunks().flatten().to_numpy()]))
        found = [places[a:b][again[a:b]] for a, b in zip(ends, ends[1:])]
        some = [k for k, x in enumerate(found) if len(x)]
        blobs = table["blobs"].combine_chunks().flatten().take(pa.array(some, pa.int64()))
        return pa.table({"blob": blobs, "places": pa.array([packed(np.diff(found[k], prepend=0)) for k in some], pa.binary())})

    dealt = texts.select("blob", "text", "anchors").mapInArrow(
        deal, "bucket int, blobs array<binary>, counts array<long>, places binary, strings binary"
    )
    return dealt.groupBy("bucket").applyInArrow(match, "blob binary, places binary")


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(blob, spans): the longest runs of bytes that the strings at the packed starts (blob, lists of them) cover."""
    for batch in batches:
        rows = []
        for places in batch.column(1):
            starts = np.sort(np.concatenate([np.cumsum(unpacked(x), dtype=np.int64) for x in places.as_py()]))
            first = np.flatnonzero(np.diff(starts, prepend=-LENGTH - 1) > LENGTH)
            ends = starts[np.append(first[1:], len(starts)) - 1] + LENGTH
            rows.append([{"start": a, "end": b} for a, b in zip(starts[first].tolist(), ends.tolist())])
        spans = pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["blob", "spans"])


def _without(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """``text`` without the bytes of ``spans``, which are in order and apart."""
    starts = [0, *(s["end"] for s in spans)]
    ends = [*(s["start"] for s in spans), len(text)]
    return b"".join(text[a:b] for a, b in zip(starts, ends))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text, spans) with the bytes of the spans taken out of the text."""
    for batch in slices(batches):
        pairs = zip(batch.column(1), batch.column(2).to_pylist())
        kept = pa.array([_without(text.as_py(), spans) if spans else text.as_py() for text, spans in pairs], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), kept, batch.column(2)], ["key", "kept", "spans"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, kept, spans) for every row of ``docs``: the bytes that remain of its text, and where bytes were removed.

    ``spans`` lists the longest runs of removed bytes in order, each from ``start`` up to ``end`` in the UTF-8 text; it
    is empty where nothing repeats. A run can begin or end within a character, so ``kept`` is binary. A null text is
    empty. Null and repeated keys pass through; equal rows are two occurrences of their text, so both are emptied.
    """
    whole = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    whole = whole.withColumn("blob", F.substring(F.unhex(F.sha2("text", 256)), 1, 16))
    known = stored(whole.select("blob", F.octet_length("text").cast("long").alias("n_bytes")), "texts")
    size = known.agg(F.sum("n_bytes")).first()[0] or 0
    anchors = whole.where(F.octet_length("text") >= LENGTH).select("blob", "text")
    anchors = stored(anchors.mapInArrow(_anchors, "blob binary, anchor long, place long"), "anchors")
    spot = F.struct("blob", "place")
    twice = anchors.groupBy("anchor").agg(F.min(spot).alias("first"), F.max(spot).alias("last"), F.count("*").alias("n"))
    twice = stored(twice.where("first <> last").select("anchor", "n"), "twice")
    # Fewer than COMMON_SHARE anchors can each make up more than that share of all, so these few go to every task.
    common = F.broadcast(twice.where(F.col("n") * COMMON_SHARE > anchors.count()).select("anchor"))
    rare = anchors.join(common, "anchor", "left_anti").join(twice.select("anchor"), "anchor", "left_semi")
    repeated = rare.unionByName(anchors.join(common, "anchor", "left_semi"))
    listed = repeated.select("blob", "anchor").distinct().groupBy("blob")
    listed = listed.agg(F.array_join(F.transform(F.collect_list("anchor"), lambda a: F.lpad(F.hex(a), 16, "0")), "").alias("hex"))
    different = whole.groupBy("blob").agg(F.first("text").alias("text"))
    maybe = stored(different.join(listed, "blob").select("blob", "text", F.unhex("hex").alias("anchors")), "candidates")
    starts = repeated_starts(maybe, max(24, size // BUCKET_BYTES)).groupBy("blob").agg(F.collect_list("places").alias("places"))
    copies = known.where(F.col("n_bytes") >= LENGTH).groupBy("blob").agg(F.count("*").alias("copies"), F.first("n_bytes").alias("end"))
    emptied = copies.where("copies > 1").select("blob", F.array(F.struct(F.lit(0).cast("long").alias("start"), "end")).alias("spans"))
    partly = starts.mapInArrow(_spans, f"blob binary, spans {SPANS}").join(emptied, "blob", "left_anti")
    removed = stored(partly.unionByName(emptied), "spans")
    found = whole.join(removed, "blob", "left").select("key", "text", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
    kind = docs.schema[key].dataType.simpleString()
    return found.mapInArrow(_cut, f"key {kind}, kept binary, spans {SPANS}").withColumnRenamed("key", key)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats text of the corpus, and the digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(read_table(spark, root, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
