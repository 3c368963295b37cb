"""Score texts for toxicity with a factorization machine over hashed terms.

A linear model adds up the weights of single terms; a factorization machine also gives every pair of terms a weight,
the product of their factor vectors, so that an insult counts for more beside the mention of a group than alone.
Terms are the words of a text and their beginnings, hashed to a fixed number of places and counted once a text.

The model is fitted on the driver on at most ``SAMPLE`` labelled texts, has a fixed size, and is broadcast; every text
is then scored whole where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.tokens import distinct, mix, slices, words_of
from stellate.llm.workers import ship_package

#: Most labelled texts that the model is fitted on.
SAMPLE = 12_000
BITS = 18
FACTORS = 4
#: A word counts whole and by its first bytes, which inflected and compound forms share.
HEADS = (4,)


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) pairs of a slice of texts: hashed words and word beginnings, not yet distinct."""
    t = words_of(column)
    head, heads = np.zeros(len(t.start), np.uint64), []
    for i in range(max(HEADS)):
        at = t.start + i
        byte = t.data[np.minimum(at, len(t.data) - 1)] if len(t.data) else at
        head = head << np.uint64(8) | np.where(at < t.end, byte | 0x20, 0).astype(np.uint64)
        if i + 1 in HEADS:
            heads.append(mix(head + np.uint64(i << 60)))
    shift = np.uint64(64 - BITS)
    return np.tile(t.row, 1 + len(HEADS)), (np.concatenate([t.code, *heads]) >> shift).astype(np.int32)


class FactorizationMachine:
    """Logistic factorization machine over sets of terms."""

    def __init__(self, bias: float, linear: np.ndarray, factors: np.ndarray):
        self.bias, self.linear, self.factors = bias, linear, factors

    def margins(self, row: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of ``n`` texts, and the sums of their terms' factors."""
        sums = np.stack([np.bincount(row, f[term], n) for f in self.factors], 1)
        squares = np.bincount(row, (self.factors ** 2).sum(0)[term], n)
        return self.bias + np.bincount(row, self.linear[term], n) + ((sums ** 2).sum(1) - squares) / 2, sums

    @classmethod
    def fit(cls, row: np.ndarray, term: np.ndarray, label: np.ndarray, epochs: int = 6, batch: int = 128,
            rate: float = 0.03, decay: float = 1e-4) -> FactorizationMachine:
        """Fit by AdaGrad on (text, term) pairs sorted by text; terms seen in fewer than 3 texts keep no weight.

        A term moves the faster the more unevenly it falls on the labels, so that common words don't learn noise.
        """
        size, n, rng = 1 << BITS, len(label), np.random.default_rng(0)
        often = np.bincount(term, minlength=size) >= 3
        row, term = row[often[term]], term[often[term]]
        share = float(np.clip(label.mean(), 0.01, 0.99)) if n else 0.01
        toxic, all_ = np.bincount(term, label[row], size), np.bincount(term, minlength=size)
        odds = (toxic + share) / (all_ - toxic + 1 - share) * (1 - share) / share
        pace = rate * np.log(odds) ** 2
        model = cls(np.log(share / (1 - share)), np.zeros(size), rng.normal(0, 0.01, (FACTORS, size)) * often)
        first = np.searchsorted(row, np.arange(n + 1))
        seen = np.full((FACTORS + 1, size), 1e-3)
        for _ in range(epochs):
            order = rng.permutation(n)
            for texts in (order[i:i + batch] for i in range(0, n, batch)):
                lengths = first[texts + 1] - first[texts]
                where = np.repeat(first[texts] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
                t, r = term[where], np.repeat(np.arange(len(texts)), lengths)
                margin, sums = model.margins(r, t, len(texts))
                error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[texts]
                touched, back = np.unique(t, return_inverse=True)
                for f in range(FACTORS + 1):
                    weights = model.linear if f == FACTORS else model.factors[f]
                    slope = error[r] if f == FACTORS else error[r] * (sums[r, f] - weights[t])
                    slope = np.bincount(back, slope, len(touched)) / batch ** 0.5 + decay * weights[touched]
                    seen[f, touched] += slope ** 2
                    weights[touched] -= pace[touched] * slope / np.sqrt(seen[f, touched])
                model.bias -= rate * error.mean()
        return cls(float(model.bias), model.linear.astype(np.float32), model.factors.astype(np.float32))


def sample_labelled(df: DataFrame, labels: DataFrame, label: str, most: int, doc_id: str = "doc_id") -> DataFrame:
    """Rows of ``df`` with a label, about ``most`` or all if fewer, chosen by a hash of their id; repeated ids count once."""
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).alias("_label"))
    share = most / max(most, known.count())
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) < F.lit(share * 1_000_003))
    return df.join(chosen, F.col(doc_id) == F.col("_id")).drop("_id")


def fit_toxicity(labelled: DataFrame, text: str = "text") -> FactorizationMachine:
    """A model from texts with ``_label``; without any rows it gives every text a score near 0."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, part in slices(b.column(0)):
                row, term = distinct(*terms_of(part))
                cut = np.searchsorted(row, np.arange(1, len(part)))
                yield pa.record_batch({"terms": [x.astype(np.int32).tobytes() for x in np.split(term, cut)],
                                       "label": b.column(1).slice(at, len(part)).cast(pa.int32())})

    ship_package(labelled.sparkSession)
    found = labelled.select(text, F.col("_label").cast("int")).mapInArrow(sets, "terms binary, label int").toArrow()
    terms = [np.frombuffer(x.as_buffer(), np.int32) for x in found["terms"]]
    row = np.repeat(np.arange(len(terms)), [len(x) for x in terms])
    return FactorizationMachine.fit(row, np.concatenate([*terms, np.empty(0, np.int32)]), found["label"].to_numpy().astype(float))


def score_toxicity(df: DataFrame, model: FactorizationMachine, text: str = "text", score: str = "score") -> DataFrame:
    """``df`` with the probability that its text is toxic; null and empty texts get the model's base rate.

    A column of ``df`` named like ``score`` is replaced.  Texts are scored whole, and an empty table stays empty.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxic(column: pa.Array) -> pa.Array:
        fm, out = shared.value, []
        useful = (fm.linear != 0) | (fm.factors != 0).any(0)
        for _, part in slices(column):
            row, term = terms_of(part)
            keep = useful[term]
            margin, _ = fm.margins(*distinct(row[keep], term[keep]), len(part))
            out.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
        return pa.array(np.concatenate(out) if out else np.empty(0))

    return df.withColumn(score, toxic(text))
