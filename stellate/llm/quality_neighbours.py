"""Classify text quality by the labels of the most similar labelled texts.

What marks a bad text is what it says and how it is written: shouting, symbols strewn between words, words and passages
repeated.  Its terms are therefore its words, hashed, beside runs of three character classes, and words that were just
used or used before.  Latent semantic analysis of the labelled sample turns weighted term counts into short vectors.
The labelled vectors are broadcast (at most ``SAMPLE`` of them), every text's cosine with each of them is computed
exactly, a block of texts at a time, and its nearest neighbours vote with their similarity as the weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.tokens import distinct, slices, words_of
from stellate.llm.workers import ship_package

#: Most labelled texts that are voted with, dimensions of their vectors, and voters for each text.
SAMPLE = 6_000
DIMENSIONS = 40
NEIGHBOURS = 15
BLOCK = 512

# Character classes by byte: 0 other, 1 small letter, 2 capital, 3 digit, 4 blank, 5 line feed, 6 full stop or comma,
# 7 exclamation or question mark, 8 other mark, 9 byte of a letter beyond ASCII.
_CLASS = np.zeros(256, np.int64)
for _n, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,", b"!?", b"#*$%&|<>=_~^{}[]\\@/\"'()-+:;`", range(128, 256)]):
    _CLASS[list(_bytes)] = _n + 1
#: Runs of three classes, the two shares of repeated words, and slots that words are hashed to.
RUNS, WORD_SLOTS = 1000, 1024
TERMS = RUNS + 2 + WORD_SLOTS


def counts_of(column: pa.Array) -> np.ndarray:
    """Term counts of a slice of texts, as a share of what each text could have of them."""
    t = words_of(column)
    n = len(t)
    kind = _CLASS[t.data]
    row = np.repeat(np.arange(n), np.diff(t.bounds))
    run = kind[:-2] * 100 + kind[1:-1] * 10 + kind[2:]
    inside = row[:-2] == row[2:]
    words = np.maximum(np.bincount(t.row, minlength=n), 1)
    slot = (t.code % np.uint64(WORD_SLOTS)).astype(np.int64)
    again = (t.code[1:] == t.code[:-1]) & (t.row[1:] == t.row[:-1])
    # Pairs of words that the text has used before: passages and lines said twice.
    pair = t.code[:-1] * np.uint64(3) + t.code[1:]
    within = t.row[1:] == t.row[:-1]
    fresh = np.bincount(distinct(t.row[1:][within], pair[within])[0], minlength=n)
    out = np.empty((n, TERMS), np.float32)
    out[:, :RUNS] = np.bincount(row[:-2][inside] * RUNS + run[inside], minlength=n * RUNS).reshape(n, RUNS) / np.maximum(np.diff(t.bounds), 1)[:, None]
    out[:, RUNS] = np.bincount(t.row[1:][again], minlength=n) / words
    out[:, RUNS + 1] = (np.bincount(t.row[1:][within], minlength=n) - fresh) / words
    out[:, RUNS + 2:] = np.bincount(t.row * WORD_SLOTS + slot, minlength=n * WORD_SLOTS).reshape(n, WORD_SLOTS) / words[:, None]
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class LabelledVectors:
    """The weights of the terms, their latent directions, and the labelled texts' unit vectors and labels."""

    weight: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return unit((np.sqrt(counts) * self.weight) @ self.directions)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among the nearest labelled texts."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosine = self.embed(counts) @ self.vectors.T
        k = min(NEIGHBOURS, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        # A neighbour's weight falls steeply with its angle: similar texts share most of their direction.
        angle = 1 - np.take_along_axis(cosine, near, 1)
        weight = 1 / (angle + 0.01)
        return ((weight * self.labels[near]).sum(1) / weight.sum(1)).clip(0, 1)


def fit_neighbours(labelled: DataFrame, text: str = "text") -> LabelledVectors:
    """Latent directions and vectors of the texts with ``_label``; without rows every text is undecided (0.5).

    The term counts are many times larger than the model, so a task fits it, and only the model comes to the driver.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, part in slices(b.column(0)):
                yield pa.record_batch({"counts": [x.astype(np.float16).tobytes() for x in counts_of(part) * 1000],
                                       "label": b.column(1).slice(at, len(part)).cast(pa.int32())})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (found := [b for b in batches if b.num_rows]):
            return
        found = pa.Table.from_batches(found)
        terms = np.empty((len(found), TERMS), np.float32)
        for i, counts in enumerate(found["counts"]):
            terms[i] = np.frombuffer(counts.as_buffer(), np.float16)
        terms /= 1000
        weight = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))).astype(np.float32) + 1
        np.sqrt(terms, out=terms)
        terms *= weight
        _, directions = np.linalg.eigh(terms.T @ terms)
        directions = directions[:, ::-1][:, :DIMENSIONS].astype(np.float32)
        model = [weight, directions, unit(terms @ directions), found["label"].to_numpy().astype(np.float32)]
        yield pa.record_batch([pa.array([x.tobytes()]) for x in model], ["weight", "directions", "vectors", "labels"])

    ship_package(labelled.sparkSession)
    counted = labelled.select(text, F.col("_label").cast("int")).mapInArrow(rows, "counts binary, label int")
    # Sums of floats depend on their order, so the rows keep theirs.
    ordered = counted.withColumn("at", F.monotonically_increasing_id()).repartition(1).sortWithinPartitions("at").drop("at")
    model = ordered.mapInArrow(fit, "weight binary, directions binary, vectors binary, labels binary").first() or [b""] * 4
    weight, directions, vectors, labels = (np.frombuffer(x, np.float32) for x in model)
    return LabelledVectors(weight, directions.reshape(-1, DIMENSIONS), vectors.reshape(-1, DIMENSIONS), labels)


def score_quality(df: DataFrame, model: LabelledVectors, text: str = "text", score: str = "score") -> DataFrame:
    """``df`` with the vote of each text's neighbours, 0 to 1; null texts count as empty.

    A column of ``df`` named like ``score`` is replaced.  Texts are read whole, and an empty table stays empty.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality(column: pa.Array) -> pa.Array:
        out = []
        for _, part in slices(column):
            counts = counts_of(part)
            out += [shared.value.vote(counts[i:i + BLOCK]) for i in range(0, len(counts), BLOCK)]
        return pa.array(np.concatenate(out).astype(float) if out else np.empty(0))

    return df.withColumn(score, quality(text))
