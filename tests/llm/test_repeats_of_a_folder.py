"""Repeated strings of a whole data folder against a count of all its 400-byte strings."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from drivefleet.llm.repeated_text import document_repeats


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_repeated_string_goes(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()}
    seen = Counter(hash(x[k : k + 400]) for x in texts.values() for k in range(len(x) - 399))
    found = {r.doc_id: r for r in document_repeats(spark, root).collect()}
    assert found.keys() == texts.keys()
    for doc, x in texts.items():
        gone = np.zeros(len(x) + 1, bool)
        for k in range(len(x) - 399):
            if seen[hash(x[k : k + 400])] > 1:
                gone[k : k + 400] = True
        left = np.frombuffer(x, np.uint8)[~gone[:-1]].tobytes()
        spans = int(np.diff(gone.astype(int), prepend=0).clip(0).sum())
        assert tuple(found[doc])[:5] == (doc, len(x), int(gone.sum()), spans, hashlib.sha256(left).hexdigest())
