"""Quality rules in a short-circuit cascade: the rule that rejects most per second of work runs first.

``measure`` counts what the fixed base limits need. A ``Cascade`` times every further rule on a bounded sample and orders
the rules by rejected documents per second, then runs each only on the documents that no earlier rule rejected. Every
task of ``judge`` samples the first documents it gets, so no text is read twice and each part of a corpus gets the order
that suits it. The order changes the cost of a run, never its verdicts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from drivefleet.llm.arrow_text import Words, slices, split_words, sums_by_text, text_bytes
from drivefleet.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SAMPLE_ROWS = 2_000


def _byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(members)] = 1
    return table


IS_SYMBOL = _byte_table(SYMBOLS)
IS_UPPER = _byte_table(bytes(range(65, 91)))
IS_LOWER = _byte_table(bytes(range(97, 123)))


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def shouting(texts: pa.Array) -> np.ndarray:
    """Over half of the ASCII letters are capitals."""
    raw, offsets = text_bytes(texts)
    upper, lower = sums_by_text(IS_UPPER[raw], offsets), sums_by_text(IS_LOWER[raw], offsets)
    return _ratio(upper, upper + lower) > 0.5


def symbol_heavy(texts: pa.Array) -> np.ndarray:
    """More than one markup symbol for every five words."""
    raw, offsets = text_bytes(texts)
    return _ratio(sums_by_text(IS_SYMBOL[raw], offsets), split_words(texts).counts) > 0.2


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """More than half of the lines that hold a word repeat an earlier line."""
    copies, lines = duplicate_lines(texts)
    return _ratio(copies, lines) > 0.5


def one_word_text(texts: pa.Array) -> np.ndarray:
    """A single word makes up over 40 percent of the words."""
    words = split_words(texts)
    if not len(words.code):
        return np.zeros(len(texts), bool)
    pairs, counts = np.unique(words.doc * np.int64(len(words.vocabulary)) + words.code, return_counts=True)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, pairs // len(words.vocabulary), counts)
    return _ratio(most, words.counts) > 0.4


def split_lines(texts: pa.Array) -> Words:
    """The lines of the texts that hold a word."""
    parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    encoded = parts.flatten().dictionary_encode()
    code = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    worded = pc.match_substring_regex(encoded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    code, doc = code[worded[code]], doc[worded[code]]
    return Words(encoded.dictionary, code, doc, np.bincount(doc, minlength=len(texts)))


def duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines with a word that equal an earlier line, and all lines with a word."""
    lines = split_lines(texts)
    first = np.unique(lines.doc * len(lines.vocabulary) + lines.code) // max(len(lines.vocabulary), 1)
    return lines.counts - np.bincount(first, minlength=len(texts)), lines.counts


def _share(parts: Words, pattern: str) -> np.ndarray:
    """Per text: the share of its words or lines in which ``pattern`` is found."""
    fits = pc.match_substring_regex(parts.vocabulary, pattern).to_numpy(zero_copy_only=False)
    return _ratio(np.bincount(parts.doc[fits[parts.code]], minlength=len(parts.counts)), parts.counts)


def few_letters(texts: pa.Array) -> np.ndarray:
    """Fewer than half of the words hold a letter."""
    return _share(split_words(texts), r"\pL") < 0.5


def only_bullets(texts: pa.Array) -> np.ndarray:
    """Three or more lines, and over 90 percent of them begin with a bullet."""
    lines = split_lines(texts)
    return (lines.counts > 2) & (_share(lines, r"^\s*[-*•‣▪]") > 0.9)


def cut_off_lines(texts: pa.Array) -> np.ndarray:
    """Three or more lines, and over 30 percent of them end in an ellipsis."""
    lines = split_lines(texts)
    return (lines.counts > 2) & (_share(lines, r"(\.\.\.|…)\s*$") > 0.3)


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells for each text of an Arrow array whether the rule rejects it."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


RULES = (
    Rule("shouting", shouting),
    Rule("symbol_heavy", symbol_heavy),
    Rule("repeated_lines", repeated_lines),
    Rule("one_word_text", one_word_text),
    Rule("few_letters", few_letters),
    Rule("only_bullets", only_bullets),
    Rule("cut_off_lines", cut_off_lines),
)


def repeated_window_words(words: Words, window: int = WINDOW) -> np.ndarray:
    """Per text: words inside a run of ``window`` words that occurs at least twice in the text.

    Runs are numbered exactly, by numbering pairs of words, then pairs of pairs, up to ``window`` (a power of two).
    """
    texts = len(words.counts)
    code, span = words.code.astype(np.int64), 1
    while span < window:
        if len(code) <= span:
            return np.zeros(texts, np.int64)
        pair = code[:-span] * (int(code.max()) + 1) + code[span:]
        code = pa.array(pair).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        span *= 2
    doc = words.doc[: len(code)]
    inside = doc == words.doc[window - 1 :]
    often = np.bincount(code[inside], minlength=int(code.max()) + 1) > 1
    start = np.flatnonzero(inside & often[code])
    if not len(start):
        return np.zeros(texts, np.int64)
    _, group, counts = np.unique(doc[start] * (int(code.max()) + 1) + code[start], return_inverse=True, return_counts=True)
    start = start[counts[group] > 1]
    size = len(words.code) + 1
    edge = np.bincount(start, minlength=size) - np.bincount(start + window, minlength=size)
    covered = np.cumsum(edge[:-1]) > 0
    return np.bincount(words.doc[covered], minlength=texts)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The base counts of each text: words, their characters, symbols, repeated lines, words in repeated windows."""
    words = split_words(texts)
    raw, offsets = text_bytes(texts)
    sizes = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(words.doc, sizes[words.code], minlength=len(texts)),
        "n_symbols": sums_by_text(IS_SYMBOL[raw], offsets),
        "n_dup_lines": duplicate_lines(texts)[0],
        "n_repeat_words": repeated_window_words(words),
    }


class Cascade:
    """Runs rules on texts, the one that rejects most texts per second first.

    Until it has seen ``sample`` texts it runs and times every rule on all of them; after that, each rule gets only the
    texts that no earlier rule rejected.
    """

    def __init__(self, rules: Sequence[Rule] = RULES, sample: int = SAMPLE_ROWS) -> None:
        self.rules = list(rules)
        self.sample = sample
        self.rejected = dict.fromkeys((r.name for r in rules), 0)
        self.seconds = dict.fromkeys((r.name for r in rules), 1e-9)

    def passing(self, texts: pa.Array) -> np.ndarray:
        """Whether each text passes all rules."""
        return self._measured(texts) if self.sample > 0 else self._short_circuit(texts)

    def _measured(self, texts: pa.Array) -> np.ndarray:
        kept = np.ones(len(texts), bool)
        for rule in self.rules:
            began = time.perf_counter()
            bad = rule.rejects(texts)
            self.seconds[rule.name] += time.perf_counter() - began
            self.rejected[rule.name] += int(bad.sum())
            kept &= ~bad
        self.sample -= len(texts)
        self.rules.sort(key=lambda r: -self.rejected[r.name] / self.seconds[r.name])
        return kept

    def _short_circuit(self, texts: pa.Array) -> np.ndarray:
        alive = np.arange(len(texts))
        for rule in self.rules:
            if len(alive):
                alive = alive[~rule.rejects(texts.take(pa.array(alive)))]
        return np.isin(np.arange(len(texts)), alive)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, the base counts, ``base_failed`` and ``kept``.

    A null or empty text has no words, so the base limits reject it. Null and repeated keys pass through unchanged;
    other columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in slices(batches):
            texts = batch.column(1)
            counts = {k: v.astype(np.int64) for k, v in measure(texts).items()}
            failed = (counts["n_words"] < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
            )
            kept = ~failed
            kept[kept] = cascade.passing(texts.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts.values()), pa.array(failed), pa.array(kept)],
                [key, *counts, "base_failed", "kept"],
            )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return docs.select(key, text).mapInArrow(run, schema + ", base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(read_table(spark, root, "documents"))
