"""Language identification by words, backing off to shorter and shorter character n-grams for words not learned.

The model holds the log frequency of every word of each language, and of every character n-gram of its words. A known word scores by its own frequency. Any other word scores by the mean over its longest n-grams of which at
least one is known. A document takes the language with the highest mean over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivefleet.llm.arrow_text import slices, split_words
from drivefleet.sources.tables import read_table

ORDERS = (4, 3, 2, 1)
ROWS_PER_LANGUAGE = 5_000
UNKNOWN = "und"
MARKS = ".,;:!?\"'()[]|"


@dataclass
class LanguageModel:
    """Log frequencies by language: one row of ``word_scores`` for each of ``words``, one of ``gram_scores[n]`` for each of
    the sorted n-gram codes ``grams[n]``."""

    languages: list[str]
    words: pa.Array
    word_scores: np.ndarray
    grams: dict[int, np.ndarray]
    gram_scores: dict[int, np.ndarray]


def plain_words(words: pa.Array) -> pa.Array:
    """Words in lower case, without punctuation at their ends."""
    return pc.utf8_trim(pc.utf8_lower(words), MARKS)


def character_grams(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """(code, word) of all n-grams of ``order`` characters; a space stands before and after each word.

    The code packs the lower 16 bits of each character; an order of four fills 64 bits.
    """
    text = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "replace"), "<u4")
    space = text == 32
    word = np.cumsum(space) - 1
    size = len(text) - order + 1
    if size <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    code, inner = np.zeros(size, np.uint64), np.zeros(size, bool)
    for k in range(order):
        code = (code << np.uint64(16)) | (text[k : k + size] & 0xFFFF).astype(np.uint64)
        if 0 < k < order - 1:
            inner |= space[k : k + size]
    keep = ~inner & ~(space[:size] & space[order - 1 :][:size])
    return code[keep].view(np.int64), word[:size][keep]


def labelled_sample(docs: DataFrame, key: str, text: str, label: str, rows: int) -> DataFrame:
    """Up to about ``rows`` documents of each language, chosen by a hash of the key."""
    labelled = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    shares = [F.lit(x) for name, n in counts.items() for x in (name, min(1.0, rows / n))]
    if not shares:
        return labelled.select(text, label)
    chance = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    return labelled.where(chance < F.create_map(*shares)[F.col(label)]).select(text, label)


def _log_shares(found: pa.Table, item: str, languages: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The distinct items and their smoothed log frequency in each language.

    An item that a language lacks has the same share in every language, so one with few documents does not attract texts
    of rare words.
    """
    encoded = pc.dictionary_encode(found[item].combine_chunks())
    place = pc.index_in(found["label"].combine_chunks(), value_set=pa.array(languages, pa.string())).to_numpy(zero_copy_only=False)
    counts = np.zeros((len(encoded.dictionary), len(languages)))
    np.add.at(counts, (encoded.indices.to_numpy(zero_copy_only=False), place), found["n"].to_numpy())
    total = counts.sum(axis=0)
    counts += 0.5 * total / total.max(initial=1)
    return encoded.dictionary, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def train(
    docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", rows: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Learn from at most about ``rows`` labelled documents of each language.

    Rows without text or label teach nothing; an empty table gives a model without languages.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            words = split_words(batch.column(0))
            labels = batch.column(1).dictionary_encode()
            own = labels.indices.to_numpy(zero_copy_only=False)[words.doc]
            pairs, n = np.unique(own * np.int64(len(words.vocabulary)) + words.code, return_counts=True)
            which = pa.array(pairs % max(len(words.vocabulary), 1))
            yield pa.RecordBatch.from_arrays(
                [
                    labels.dictionary.take(pa.array(pairs // max(len(words.vocabulary), 1))),
                    plain_words(words.vocabulary).take(which),
                    pa.array(n),
                ],
                ["label", "word", "n"],
            )

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in ORDERS:
                code, word = character_grams(batch.column(1).to_pylist(), order)
                which = pa.array(word)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(which),
                        pa.array(np.full(len(code), order, np.int32)),
                        pa.array(code),
                        batch.column(2).take(which),
                    ],
                    ["label", "size", "gram", "n"],
                )

    sample = labelled_sample(docs, key, text, label, rows)
    words = sample.mapInArrow(count_words, "label string, word string, n long").where("word <> ''")
    words = words.groupBy("label", "word").agg(F.sum("n").alias("n")).persist()
    grams = words.mapInArrow(count_grams, "label string, size int, gram long, n long")
    grams = grams.groupBy("label", "size", "gram").agg(F.sum("n").alias("n")).persist()
    languages = sorted(r.label for r in words.select("label").distinct().collect())
    if not languages:
        words.unpersist()
        return LanguageModel([], pa.array([], pa.string()), np.empty((0, 0), np.float32), {}, {})
    # The bound on labelled documents is the only one on the size of the model.
    all_words, all_grams = words.toArrow(), grams.toArrow()
    grams.unpersist()
    words.unpersist()
    vocabulary, word_scores = _log_shares(all_words, "word", languages)
    model = LanguageModel(languages, vocabulary, word_scores, {}, {})
    for order in ORDERS:
        own = all_grams.filter(pc.equal(all_grams["size"], order))
        codes, scores = _log_shares(own, "gram", languages)
        ranked = np.argsort(codes.to_numpy(zero_copy_only=False))
        model.grams[order] = codes.to_numpy(zero_copy_only=False)[ranked]
        model.gram_scores[order] = scores[ranked]
    return model


def score_words(model: LanguageModel, words: pa.Array) -> np.ndarray:
    """A row of log frequencies for each word; a word without a known character scores 0 in all languages."""
    place = pc.fill_null(pc.index_in(words, value_set=model.words), -1).to_numpy(zero_copy_only=False)
    scores = np.zeros((len(words), len(model.languages)), np.float32)
    scores[place >= 0] = model.word_scores[place[place >= 0]]
    left = np.flatnonzero(place < 0)
    for order in ORDERS:
        known = model.grams[order]
        if not len(left) or not len(known):
            continue
        code, word = character_grams(words.take(pa.array(left)).to_pylist(), order)
        at = np.minimum(np.searchsorted(known, code), len(known) - 1)
        hit = known[at] == code
        at, word = at[hit], word[hit]
        n = np.bincount(word, minlength=len(left))
        some = n > 0
        for k in range(len(model.languages)):
            total = np.bincount(word, model.gram_scores[order][at, k], minlength=len(left))
            scores[left[some], k] = total[some] / n[some]
        left = left[~some]
    return scores


def predict(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """For each text the place of its language in ``model.languages``, one past the end for none, and the score."""
    texts = pc.fill_null(texts, "")
    known = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False) & bool(model.languages)
    if not known.any():
        return np.full(len(texts), len(model.languages)), np.zeros(len(texts))
    words = split_words(texts)
    plain = plain_words(words.vocabulary).dictionary_encode()
    scores = score_words(model, plain.dictionary)
    code = plain.indices.to_numpy(zero_copy_only=False)[words.code]
    total = [np.bincount(words.doc, scores[code, k], minlength=len(texts)) for k in range(scores.shape[1])]
    mean = np.stack(total, axis=1) / np.maximum(words.counts, 1)[:, None]
    share = 1 / np.exp(mean - mean.max(axis=1, keepdims=True)).sum(axis=1)
    return np.where(known, mean.argmax(axis=1), len(model.languages)), np.where(known, share, 0.0)


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) for every row of ``docs``.

    ``score`` is the share of the predicted language in the mean word likelihood. A text that is null or has no letter
    is ``und`` with score 0, and so is every text when the model has no language. A tie goes to the first name. Null and
    repeated keys pass through; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNKNOWN])
        for batch in slices(batches):
            best, share = predict(batch.column(1), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), names.take(pa.array(best)), pa.array(share)], [key, "lang_pred", "score"]
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has a language; null texts and texts without a letter go."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place):
            yield batch.filter(pa.array(predict(batch.column(place), model)[0] < len(model.languages)))

    return docs.mapInArrow(run, docs.schema) if model.languages else docs


def held_out(key: str = "doc_id") -> Column:
    """Whether a document belongs to the third that training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, root, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
