"""Corpus counts of n-grams against a plain count, however many times the n-grams are dealt."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stellate.llm import corpus_counts
from stellate.llm.tokens import words_of


@pytest.mark.parametrize(("deal_bits", "merged", "part_bytes"), [(10, 1024, 4 << 20), (10, 1024, 300), (2, 3, 300), (3, 2, 2000)])
def test_counts_are_those_of_the_whole_corpus(spark, monkeypatch, deal_bits, merged, part_bytes):
    for name, value in {"DEAL_BITS": deal_bits, "MERGED": merged, "PART_BYTES": part_bytes}.items():
        monkeypatch.setattr(corpus_counts, name, value)
    rnd = random.Random(2)
    # Every third word is the same one.
    texts = [" ".join("often" if rnd.random() < 0.3 else f"w{rnd.randrange(900)}" for _ in range(rnd.randint(0, 40))) for _ in range(300)] + [None, ""]

    def words(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(words_of(docs.column("text")).code & ~np.uint64(1), return_counts=True)

    def listed(docs: pa.RecordBatch, totals: np.ndarray) -> pa.Table:
        codes, own = words(docs)
        return pa.table({"code": codes.view(np.int64), "own": own, "total": totals})

    blocks = corpus_counts.pack(spark.createDataFrame([(t,) for t in texts], "text string").repartition(13), "text")
    totals = corpus_counts.count_ngrams(blocks, words)
    got = corpus_counts.with_totals(blocks, totals, listed, "code long, own long, total long").groupBy("code").agg(
        F.sum("own").alias("own"), F.min("total").alias("least"), F.max("total").alias("most")).collect()
    want = Counter(w for t in texts for w in (t or "").split())
    assert all(r.own == r.least == r.most for r in got)
    assert sorted(r.own for r in got) == sorted(want.values())
    assert totals.agg(F.sum("known")).first()[0] == len(want)
