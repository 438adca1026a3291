"""From raw documents to packed training sequences: language, near copies, benchmark leaks, personal data, packing.

Each stage takes the documents that the stage before it kept. ``run`` writes every stage's result under the cluster's
shared folder before the next one reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from drivefleet.llm import benchmark_leaks, language_id, packing, pseudonyms, similar_documents
from drivefleet.llm.tables import stored
from drivefleet.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a recognisable language, learned from their own labels."""
    return language_id.in_known_language(docs, language_id.train(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar_documents.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str, key: str = pseudonyms.EXAMPLE_KEY) -> DataFrame:
    """The same documents with pseudonyms for personal data, made with the secret ``key``."""
    return pseudonyms.pseudonymised(docs, key=key)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every piece of every document, with their place in the training sequences."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)))


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str, key: str = pseudonyms.EXAMPLE_KEY) -> DataFrame:
    """All stages over the documents of the data folder ``root``.

    Give a secret ``key`` of your own: whoever knows it can undo the pseudonyms.
    """
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        options = {"key": key} if stage is replace_personal_data else {}
        docs = stored(stage(spark, docs, root, **options), name)
    return docs
