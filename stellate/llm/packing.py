"""Pack documents into training sequences of a fixed number of tokens with as little padding and cutting as possible.

Long documents fill windows of their own; what is left of each is a piece shorter than a window.  Pieces of one length
are interchangeable, so the packing is planned on their counts alone, at most one for each length: minimum bin slack
takes the longest piece left, finds the multiset of other lengths that fills the window closest to its end by a subset
sum over bitsets, and reads it back with the number of pieces of each length.  The pattern is repeated as often as the
counts allow, so that the plan stays short whatever the size of the corpus.  Where no multiset fills the window, one more
piece is cut to fill it; what remains in the end goes into sequences whose lengths are powers of two.

Each text is tokenised once.  Pieces are numbered by length, and the plan tells every stretch of these numbers its places.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stellate.llm.tokens import slices
from stellate.llm.workers import ship_package
from stellate.operators.identity import assign_dense_keys
from stellate.sources.storage import output_dir, write_table

WINDOW = 1024
#: The id that ends every document.
END = 0
#: The pattern that byte-level vocabularies split texts by, and the one control string of the usual one.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CONTROL = "<|endoftext|>"
_PLAN = ("size int, first long, last long, nth long, per int, sequence long, at int, skip int, length int")


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    """An encoder from the lines of a rank file."""
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={CONTROL: len(known)})


def tokenise(df: DataFrame, ranks: bytes, text: str, doc_id: str) -> DataFrame:
    """(row, doc_id, n, ids) of every row, written: the number of ids with the end, and the ids, two bytes each."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    if len(ranks.splitlines()) >= 1 << 16:
        raise ValueError("ids of this vocabulary don't fit two bytes")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, row = encoder(shared.value).encode, TaskContext.get().partitionId() << 33
        for batch in batches:
            for at, part in slices(batch.column(1)):
                ids = [np.array([*encode(t or "", allowed_special="all"), END], "<u2").tobytes() for t in part.to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(range(row, row + len(ids)), pa.int64()), batch.column(0).slice(at, len(ids)),
                                                  pa.array([len(x) // 2 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["row", "doc_id", "n", "ids"])
                row += len(ids)

    kind = dict(df.dtypes)[doc_id]
    return write_table(df.select(doc_id, text).mapInArrow(encode, f"row long, doc_id {kind}, n long, ids binary"), output_dir(df.sparkSession, "token_ids"))


def fill(have: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take, out of ``have``, so that they come as close to ``room`` as can be."""
    reach, steps, whole = 1, [], (1 << room + 1) - 1
    for length in sorted((x for x in have if x <= room), reverse=True):
        left, take = min(have[length], room // length), 1
        while left > 0 and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & whole
            left, take = left - take, 2 * take
    at, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] = chosen.get(length, 0) + take
            at -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], window: int = WINDOW) -> list[tuple]:
    """Places for ``counts`` pieces of each length, numbered from 0 by ascending length, as rows of ``_PLAN``.

    The pieces ``first`` to ``last`` - 1, all of length ``size``, go ``per`` to a sequence from ``sequence`` on, of which
    the first one has ``nth`` already, and lie there from token ``at`` on; ``skip`` and ``length`` tell which part of
    each piece is meant, if it was cut.
    """
    lots, first = {}, 0
    for size in sorted(counts):  # (size when numbered, first number, pieces, tokens placed before)
        lots[size] = [(size, first, counts[size], 0)]
        first += counts[size]
    have, left = dict(counts), sum(size * n for size, n in counts.items())
    plan, sequence = [], 0

    def take(length: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """Removes ``n`` pieces of a length, in lots."""
        have[length] -= n
        while n:
            size, first, count, skip = lots[length].pop()
            if count > n:
                lots[length].append((size, first + n, count - n, skip))
            yield size, first, min(count, n), skip
            n -= min(count, n)
        if not have[length]:
            del have[length], lots[length]

    while left:
        room = window if left >= window else 1 << left.bit_length() - 1
        fits = [x for x in have if x <= room]
        chosen = {}
        if fits:
            longest = max(fits)
            chosen = fill(have | {longest: have[longest] - 1}, room - longest)
            chosen[longest] = chosen.get(longest, 0) + 1
        slack = room - sum(x * k for x, k in chosen.items())
        # Every piece left over is longer than the slack, or it would have been taken.
        cut = max(x for x in have if have[x] > chosen.get(x, 0)) if slack else None
        times = min(have[x] // (chosen.get(x, 0) + (x == cut)) for x in {*chosen, *([cut] if cut else [])})
        at = 0
        for length, per in sorted(chosen.items(), reverse=True):
            nth = 0
            for size, first, n, skip in take(length, per * times):
                plan.append((size, first, first + n, nth % per, per, sequence + nth // per, at, skip, length))
                nth += n
            at += per * length
        if cut:
            nth, rest = 0, cut - slack
            for size, first, n, skip in list(take(cut, times)):
                plan.append((size, first, first + n, 0, 1, sequence + nth, at, skip, slack))
                lots.setdefault(rest, []).append((size, first, n, skip + slack))
                have[rest] = have.get(rest, 0) + n
                nth += n
        left -= times * room
        sequence += times
    return plan


def pack_documents(df: DataFrame, ranks: bytes, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids) of every piece of every document.

    ``ranks`` is the content of a rank file of a byte-level vocabulary.  A document is its text's ids and the end; a null
    or empty text has the end alone.  The piece is ``length`` ids from the document's ``start`` and lies at ``offset`` of
    its sequence; ``ids`` holds them, two bytes each, low byte first.  Sequences have ``window`` ids without padding, but
    for a few at the end, whose lengths are powers of two.  Rows that repeat an id are documents of their own, other
    columns don't matter, and an empty table gives no pieces.
    """
    spark = df.sparkSession
    tokens = tokenise(df, ranks, text, doc_id)
    size, start = F.least(F.lit(window), F.col("n") - F.col("start")).cast("int").alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(window).cast("long")))
    pieces = tokens.select("row", "n", start.alias("start")).select("row", "start", size)
    # At most one count for each length up to the window.
    counts = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}
    plan = spark.createDataFrame(plan_sequences(counts, window), _PLAN)
    numbered = assign_dense_keys(pieces, ["size", "row", "start"], "number", start=0).withColumnRenamed("size", "_size")
    here = (F.col("_size") == F.col("size")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last"))
    nth = F.col("nth") + F.col("number") - F.col("first")
    # The plan's length depends on the window alone.
    placed = numbered.join(F.broadcast(plan), here).select(
        "row", (F.col("start") + F.col("skip")).alias("start"), F.col("length").cast("long").alias("length"),
        (F.col("sequence") + F.floor(nth / F.col("per"))).alias("sequence_id"), (F.col("at") + nth % F.col("per") * F.col("length")).cast("long").alias("offset"))
    ids = F.substring("ids", (2 * F.col("start") + 1).cast("int"), (2 * F.col("length")).cast("int"))
    return placed.join(tokens, "row").select("doc_id", "start", "length", F.col("n").alias("doc_tokens"), "sequence_id", "offset", ids.alias("ids"))


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The CRC-32 of each row's ids as four bytes each, low byte first."""
    from zlib import crc32
    return pa.array([crc32(np.frombuffer(x.as_buffer(), "<u2").astype("<u4").tobytes()) for x in ids], pa.int64())
