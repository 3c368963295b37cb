"""Score texts with a bigram model whose estimates are mixed by deleted interpolation.

A word's probability is a mixture of its maximum-likelihood estimates after the word before it, on its own, and the
uniform one.  How far the first can be trusted depends on how often its context was seen, so each bucket of context
frequencies has mixture weights of its own.  They are learned by expectation-maximisation on held-out counts: for the
texts they are learned from, the counts are taken without the text itself.

Counts are exact and cover the whole training part; they grow with it and are never gathered in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.llm.corpus_counts import count_ngrams, pack, with_totals
from stellate.llm.tokens import BASE, mix, words_of

#: Buckets of context frequencies, one for each power of two.
BUCKETS = 24
_END = mix(np.array([3], np.uint64))
# Where weights are learned, probabilities are told apart to a quarter of a power of two, down to 2^-50.
_STEPS, _LEVELS = 4, 202


def tokens(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word code and pair code of every token; each text ends with an end token, which is also its first context."""
    t = words_of(docs.column("text"))
    length = np.bincount(t.row, minlength=len(t)) + 1
    row = np.repeat(np.arange(len(t)), length)
    last = np.cumsum(length) - 1
    word = np.empty(len(row), np.uint64)
    inner = np.ones(len(row), bool)
    inner[last] = False
    word[inner], word[last] = t.code, _END[0]
    before = np.concatenate([_END, word[:-1]])  # the token before a text's first is the end of another text
    one = np.uint64(1)
    return row, word & ~one, mix(before * np.uint64(BASE) + word) | one


def ask_counts(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    row, word, pair = tokens(docs)
    learn = docs.column("learn").to_numpy(zero_copy_only=False)[row].astype(float)
    codes, back = np.unique(np.concatenate([word, pair]), return_inverse=True)
    return codes, np.bincount(back, np.tile(learn, 2), len(codes))


def estimates(docs: pa.RecordBatch, totals: np.ndarray, without_own: bool) -> tuple[np.ndarray, ...]:
    """Text, and corpus counts of the pair, its context and the word, for every token."""
    row, word, pair = tokens(docs)
    codes, back = np.unique(np.concatenate([word, pair]), return_inverse=True)
    count = totals[back]
    if without_own:
        _, same, own = np.unique(np.tile(row, 2) * np.int64(len(codes)) + back, return_inverse=True, return_counts=True)
        count = count - own[same]
    word_count, pair_count = np.split(count, 2)
    first = np.concatenate([[True], row[1:] != row[:-1]])
    end = totals[np.searchsorted(codes, _END[0] & ~np.uint64(1))] - without_own if len(codes) else 0
    context = np.where(first, end, np.concatenate([[0], word_count[:-1]]))
    return row, pair_count, context, word_count


def bucket_of(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(context, 0) + 1).astype(np.int64), BUCKETS - 1)


def learn_weights(blocks: DataFrame, totals: DataFrame, n_tokens: int, rounds: int = 60) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each bucket of context frequencies."""
    def level(share: np.ndarray) -> np.ndarray:
        """0 for none, else 1 for a share of 1, and one more for each step below it."""
        return np.where(share > 0, np.clip(np.round(-np.log2(np.maximum(share, 1e-300)) * _STEPS) + 1, 1, _LEVELS - 1), 0).astype(np.int64)

    def tally(docs: pa.RecordBatch, totals: np.ndarray) -> pa.Table:
        row, pair, context, word = estimates(docs, totals, True)
        use = docs.column("learn").to_numpy(zero_copy_only=False)[row]
        cells = (bucket_of(context) * _LEVELS + level(pair / np.maximum(context, 1))) * _LEVELS + level(word / n_tokens)
        n = np.bincount(cells[use], minlength=BUCKETS * _LEVELS ** 2)
        cells = np.flatnonzero(n)
        return pa.table({"bucket": cells // _LEVELS ** 2, "pair": cells // _LEVELS % _LEVELS, "word": cells % _LEVELS, "n": n[cells]})

    # Bounded by the buckets and the levels of the two estimates, whatever the size of the corpus.
    table = with_totals(blocks, totals, tally, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toArrow()
    bucket, pair, word, n = (table[c].to_numpy() for c in ("bucket", "pair", "word", "n"))
    share = lambda x: np.where(x == 0, 0, 2.0 ** ((1 - x) / _STEPS))
    parts = np.stack([share(pair), share(word), np.full(len(n), 1 / n_tokens)])
    weights = np.full((3, BUCKETS), 1 / 3)
    for _ in range(rounds):
        mine = weights[:, bucket] * parts
        mine *= n / mine.sum(0)
        # A tenth of a token each keeps every weight above 0.
        weights = np.stack([np.bincount(bucket, m, BUCKETS) for m in mine]) + 0.1
        weights /= weights.sum(0)
    return weights


def score_texts(df: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row, from the texts where ``learn`` is true.

    Both scores are log10 probabilities of the whole text with its end.  The base score uses single words with 0.1 added
    to each count.  A null text counts as empty and has its end alone, repeated rows count as often as they are there,
    other columns don't matter; without training texts every token is unknown.
    """
    docs = df.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = pack(docs, "text")
    totals = count_ngrams(blocks, ask_counts)
    distinct = totals.agg(F.sum("known")).first()[0] or 0
    lengths = docs.where("learn").agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) + 1)).first()[0]
    n_tokens = int(lengths or 0)
    weights = learn_weights(blocks, totals, max(n_tokens, 1))

    def score(docs: pa.RecordBatch, totals: np.ndarray) -> pa.Table:
        row, pair, context, word = estimates(docs, totals, False)
        n = docs.num_rows
        w = weights[:, bucket_of(context)]
        p = w[0] * pair / np.maximum(context, 1) + w[1] * word / max(n_tokens, 1) + w[2] / (distinct + 1)
        base = np.log10((word + 0.1) / (n_tokens + 0.1 * (distinct + 1)))
        return pa.table({"doc_id": docs.column("doc_id"), "n_tokens": np.bincount(row, minlength=n), "n_known": np.bincount(row, word > 0, n).astype(np.int64),
                         "train_tokens": np.full(n, n_tokens), "base_score": np.bincount(row, base, n), "score": np.bincount(row, np.log10(p), n)})

    return with_totals(blocks, totals, score, f"doc_id {dict(df.dtypes)[doc_id]}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
