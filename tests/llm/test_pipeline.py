"""The corpus pipeline on a few made-up documents, one for each decision that it takes."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from drivefleet.llm.packing import TOKENIZER
from drivefleet.session import fresh_path


def test_each_stage_takes_effect(spark):
    rng = random.Random(11)
    story = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(6)]
    item = " ".join(story[5].split()[10:30])
    near = story[1].rsplit(" ", 1)[0] + " changed"
    texts = {1: story[0], 2: story[1], 3: near, 4: "1234 !!", 5: None, 6: f"{story[2]} {item} {story[3]}", 7: f"{story[4]} call 212-555-0100 now"}
    root = fresh_path(spark, "pipeline-test")
    rows = [(k, text, "en", "x", len(text or "")) for k, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    decoded = []
    for key in ("first", "second"):
        pieces = sorted(corpus_pipeline.run(spark, root, key=key).collect(), key=lambda r: (r.doc_id, r.piece))
        assert [r.doc_id for r in pieces] == [1, 2, 7]
        assert tokenizer.encode(story[0], add_special_tokens=False).ids == np.frombuffer(pieces[0].ids, "<u4").tolist()[:-1]
        decoded.append(np.frombuffer(pieces[2].ids, "<u4").tolist())
    plain = tokenizer.encode(texts[7], add_special_tokens=False).ids
    assert decoded[0][:-1] != plain and decoded[0] != decoded[1]
