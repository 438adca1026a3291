"""Vectorised helpers for texts in Arrow batches: words, per-document sums, bounded slices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def pieces_of(batch: pa.RecordBatch, sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the ``sizes`` of the rows of each piece add up to about ``limit``; a larger row comes alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def slices(batches: Iterator[pa.RecordBatch], text: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text column of each piece stays near ``limit`` bytes; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        yield from pieces_of(batch, sizes, limit)
    # Python workers serve later stages too; without this they keep what this one needed.
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """Words of a slice of texts: ``code[i]`` points into ``vocabulary``, ``doc[i]`` is the row, ``counts`` words per row."""

    vocabulary: pa.Array
    code: np.ndarray
    doc: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Words as runs of characters other than space and the controls 9 to 13; null texts have none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = parts.flatten().dictionary_encode()
    code = encoded.indices.to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    blank = pc.index(encoded.dictionary, "").as_py()
    if blank >= 0:
        real = code != blank
        code, doc = code[real], doc[real]
    return Words(encoded.dictionary, code, doc, np.bincount(doc, minlength=len(texts)))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets of each text in them; null texts are empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, ends - ends[0]


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per byte) within each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit of the result depends on every bit of the input."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64, copy=True)
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
        return x


def packed(values: np.ndarray) -> bytes:
    """32-bit numbers byte plane by byte plane: the upper bytes of sorted or small numbers then compress to little."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` wrote."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
