"""Token sequences of fixed capacity, packed best fit with a certificate for every partition.

Documents are tokenised and cut into pieces no longer than a sequence. Partitions of pieces are packed by best-fit
decreasing. Dual-feasible functions of the lengths give a lower bound on the sequences that a partition needs. A
partition that meets its bound keeps its sequences but the emptiest; one with a gap gives up all that have room to
spare. What is given up meets in fewer partitions and is packed again, until one partition is left.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from drivefleet.llm.arrow_text import slices, split_words
from drivefleet.llm.tables import stored
from drivefleet.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 2048
END_ID = 0
PART_PIECES = 50_000
FIRST_PARTS = 16
SMALL_PART = 2_000
MAX_ROUNDS = 12
# A word of Latin letters, perhaps with one full stop or comma: its ids are those of the lower-case word, then the mark.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
WORDS_PER_TEXT = 200
TEXTS_PER_CALL = 64
PIECES_PER_BATCH = 1024


def _token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    """The ids of each text. Few texts go at a time, as an encoding takes far more memory than its ids."""
    ids = []
    for i in range(0, len(texts), TEXTS_PER_CALL):
        found = tokenizer.encode_batch_fast(texts[i : i + TEXTS_PER_CALL], add_special_tokens=False)
        ids += [np.array(e.ids, np.uint32) for e in found]
    return ids


class WordTokens:
    """Token ids of single words, for a tokenizer that ignores case and white space and marks the ends of words."""

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.model = Tokenizer(self.whole.model)
        self.model.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.whole.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = {mark: self.whole.encode(mark, add_special_tokens=False).ids for mark in ".,"}

    def _plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Lengths and joined ids of words that hold only lower-case letters."""
        texts = words.to_pylist()
        calls = [" ".join(texts[i : i + WORDS_PER_TEXT]) for i in range(0, len(texts), WORDS_PER_TEXT)]
        ids = np.concatenate(_token_ids(self.model, calls))
        return np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1), ids

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets (one more than words) and ids of all ``words`` end to end."""
        plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False)
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # word, place in the word, ids
        sizes = np.zeros(len(words), np.int64)
        if plain.any():
            which, own = np.flatnonzero(plain), words.filter(pa.array(plain))
            cores = pc.utf8_lower(pc.utf8_rtrim(own, ".,")).dictionary_encode()
            lengths, ids = self._plain(cores.dictionary)
            code = cores.indices.to_numpy(zero_copy_only=False)
            sizes[which] = lengths[code]
            parts.append((*_expand(which, lengths[code]), ids[_ranges((np.cumsum(lengths) - lengths)[code], lengths[code])]))
            for mark, mark_ids in self.marks.items():
                marked = which[pc.ends_with(own, mark).to_numpy(zero_copy_only=False)]
                word, place = _expand(marked, np.full(len(marked), len(mark_ids)))
                parts.append((word, place + sizes[word], np.tile(np.array(mark_ids, np.uint32), len(marked))))
                sizes[marked] += len(mark_ids)
        if not plain.all():
            which = np.flatnonzero(~plain)
            ids = _token_ids(self.whole, words.filter(pa.array(~plain)).to_pylist())
            sizes[which] = [len(x) for x in ids]
            parts.append((*_expand(which, sizes[which]), np.concatenate(ids)))
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        out = np.zeros(offsets[-1], np.uint32)
        for word, place, ids in parts:
            out[offsets[word] + place] = ids
        return offsets, out


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts`` and have ``sizes``, end to end."""
    places = np.repeat((starts - (np.cumsum(sizes) - sizes)).astype(starts.dtype), sizes)
    places += np.arange(len(places), dtype=starts.dtype)
    return places


def _expand(items: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each item repeated by its size, and the place within the item."""
    return np.repeat(items, sizes), _ranges(np.zeros(len(sizes), np.int64), sizes)


@functools.cache
def word_tokens(definition: str) -> WordTokens:
    """One tokenizer for each Python worker."""
    return WordTokens(definition)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """(key, piece, start, length, ids) of every document's token ids, which end with id 0.

    ``ids`` holds the piece's ids as little-endian 32-bit numbers end to end, as ``numpy.frombuffer(ids, "<u4")`` reads.
    ``tokenizer`` is the path of a definition file that the driver reads. A null text is empty: one piece that holds
    the end id alone. Null and repeated keys pass through; other columns are not read.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(definition)
        for batch in slices(batches, limit=8 << 20):
            words = split_words(batch.column(1))
            offsets, ids = tokens.encode(words.vocabulary)
            sizes = np.diff(offsets)[words.code]
            lengths = np.bincount(words.doc, sizes, minlength=batch.num_rows).astype(np.int64) + 1
            ends = np.cumsum(lengths)
            stream = np.full(ends[-1], END_ID, "<u4")
            inside = np.ones(len(stream), bool)
            inside[ends - 1] = False
            # A slice has fewer tokens than bytes, so 32 bits hold their places in half the memory.
            stream[inside] = ids[_ranges(offsets.astype(np.int32)[words.code], sizes)]
            doc, piece = _expand(np.arange(batch.num_rows), -(-lengths // capacity))
            start = piece * capacity
            length = np.minimum(capacity, lengths[doc] - start)
            first = (ends - lengths)[doc] + start
            for i in range(0, len(doc), PIECES_PER_BATCH):
                own = slice(i, i + PIECES_PER_BATCH)
                ids = [stream[a : a + n].tobytes() for a, n in zip(first[own].tolist(), length[own].tolist())]
                numbers = (piece[own].astype(np.int32), start[own], length[own])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc[own])), *map(pa.array, numbers), pa.array(ids, pa.binary())],
                    [key, "piece", "start", "length", "ids"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def least_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A lower bound on the sequences that hold pieces of these lengths, the best over two families of dual-feasible functions.

    The first counts pieces over ``capacity - t`` as full sequences and ignores those under ``t``. The second rounds
    each length down to a multiple of ``capacity / (k + 1)`` and counts that multiple as one ``k``-th.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    below = np.where(t > 0, total[np.maximum(t - 1, 0)], 0)
    large = number[-1] - number[capacity - t]
    best = int(np.max(-(-(large * capacity + total[capacity - t] - below) // capacity)))
    size = np.arange(capacity + 1)
    for k in range(1, 21):
        scaled = (k + 1) * size
        share = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)  # in parts of k * capacity
        best = max(best, int(-(-(counts * share).sum() // (k * capacity))))
    return best


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The bin of each piece: longest first, each into the fullest bin that still has room."""
    bins = np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, used = 0, 0  # bit r of free: some bin has r tokens left
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                free &= ~(1 << left)
        else:
            left, b, used = capacity, used, used + 1
        bins[i] = b
        if left > size:
            room[left - size].append(b)
            free |= 1 << (left - size)
    return bins


def _filler(turn: int, last: bool, capacity: int) -> Callable[[pa.Table], pa.Table]:
    """A function that packs one partition and marks the pieces to hand on; in the ``last`` turn there are none."""

    def fill(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins = best_fit(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        used = np.bincount(bins, lengths).astype(np.int64)
        before = np.cumsum(lengths[order]) - lengths[order]
        offset = np.empty(len(bins), np.int64)
        offset[order] = before - (np.cumsum(used) - used)[bins[order]]
        if last:
            spare = np.zeros(len(used), bool)
        elif len(used) > least_sequences(lengths, capacity):
            spare = used < capacity - capacity // 64
        else:
            spare = np.arange(len(used)) == np.argmin(used)
        part = table.column("_part")[0].as_py()
        found = {"sequence_id": (turn << 58) + (part << 24) + bins, "offset": offset, "_open": spare[bins]}
        for name, values in found.items():
            table = table.append_column(name, pa.array(values))
        return table.drop_columns(["_part"])

    return fill


def pack(pieces: DataFrame, capacity: int = CAPACITY, part_pieces: int = PART_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the ``offset`` of each piece in its sequence.

    ``length`` must lie between 1 and ``capacity``. Columns named like the two new ones are replaced. A partition holds
    about ``part_pieces`` pieces, dealt by a hash of their order in the input, so repeated rows spread. Only the lengths
    are dealt; the other columns join their places at the end.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    whole = stored(pieces.select(*names, F.monotonically_increasing_id().alias("_row")), "pieces")
    pool = whole.select("_row", "length")
    done = None
    for turn in range(MAX_ROUNDS):
        count = pool.count()
        spread = min(FIRST_PARTS, count // SMALL_PART) if turn == 0 else 1
        parts = max(1, spread, -(-count // part_pieces))
        last = parts == 1 or turn == MAX_ROUNDS - 1

        dealt = pool.withColumn("_part", F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(parts)))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pool.schema)
        packed = stored(
            dealt.groupBy("_part").applyInArrow(_filler(turn, last, capacity), schema + ", sequence_id long, offset long, _open boolean"), "packed"
        )
        closed = packed.where("not _open").select("_row", "sequence_id", "offset")
        done = closed if done is None else done.unionByName(closed)
        if last or not count:
            break
        pool = packed.where("_open").select(pool.columns)
    return whole.join(done, "_row").select(*names, "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """The place and checksum of every document's tokens, packed into as few sequences of 2048 as the packing finds.

    ``tokenizer`` defaults to ``TOKENIZER`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    packed = pack(token_pieces(read_table(spark, root, "documents"), tokenizer))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
