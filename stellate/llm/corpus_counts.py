"""Count n-grams over a whole corpus and bring the counts back to where they are needed.

A join of every token with its count would shuffle every token, and a frequent one would swamp a task.  Here documents
are packed into compressed blocks; each block asks once for each of its distinct n-grams, with its own count; the asks
are dealt out by the n-gram's hash, summed, and answered in the order they were asked in.  The blocks' texts move once,
and everything lies in shared storage in between.

A block deals its n-grams to a limited number of parts.  If a corpus needs more parts, the asks of many blocks are merged
within each part, and the merged ones are dealt further.  So the rows grow in line with the corpus, and an n-gram adds
one number to a limited number of merged blocks however frequent it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.tokens import slices
from stellate.llm.workers import ship_package
from stellate.sources.storage import output_dir, write_table

#: Bytes of text in a block, and bytes of text whose n-grams are summed in one group.
BLOCK_BYTES = 4 << 20
PART_BYTES = 4 << 20
#: Parts that one block is dealt to, as a power of two, and blocks of which the asks for one part are merged.
DEAL_BITS = 10
MERGED = 1 << DEAL_BITS


def pack(df: DataFrame, text: str) -> DataFrame:
    """(block, n_docs, bytes, docs): the rows of ``df`` as compressed Arrow batches of about ``BLOCK_BYTES``."""
    ship_package(df.sparkSession)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, part in slices(batch.column(batch.schema.get_field_index(text)), BLOCK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(batch.slice(at, len(part)))
                yield pa.record_batch({"block": pa.array([block], pa.int64()), "n_docs": pa.array([len(part)], pa.int64()),
                                       "bytes": pa.array([part.nbytes], pa.int64()), "docs": pa.array([sink.getvalue().to_pybytes()])})
                block += 1

    return write_table(df.mapInArrow(packed, "block long, n_docs long, bytes long, docs binary"), output_dir(df.sparkSession, "text_blocks"))


def unpack(docs: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(docs.as_buffer()).read_next_batch()


def to_bytes(numbers: np.ndarray) -> bytes:
    """The first byte of every number, then the second of every one, and so on: like bytes together compress better."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_bytes(data: pa.Scalar, dtype: type[np.generic]) -> np.ndarray:
    return np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()


def _deal(block: int, codes: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """A block's ascending codes and their counts, a row for each part; the first ``bits`` bits of a code name its part."""
    part = (codes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(codes), np.int64)
    parts, first = np.unique(part, return_index=True)
    cut = lambda x: pa.array([to_bytes(y) for y in np.split(x, first[1:])][:len(parts)], pa.binary())
    return pa.record_batch({"block": np.full(len(parts), block, np.int64), "part": parts, "codes": cut(codes), "counts": cut(counts)})


def _sum(group: pa.Table, kind: type[np.integer]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes of some asks, their summed counts, and where each asked code stands among them."""
    codes = np.concatenate([from_bytes(x, np.uint64) for x in group["codes"]])
    counts = np.concatenate([from_bytes(x, kind) for x in group["counts"]])
    order = np.argsort(codes)
    codes = codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    place = np.empty(len(codes), np.int64)
    place[order] = np.cumsum(new) - 1
    return codes[new], np.add.reduceat(counts[order].astype(np.int64), np.flatnonzero(new)), place


def _answers(group: pa.Table, totals: np.ndarray, known: int) -> pa.Table:
    """The totals of all asked codes, put one after another, as a row for each ask."""
    ends = np.cumsum([len(x.as_buffer()) // 8 for x in group["codes"]])
    return pa.table({"block": group["block"], "part": group["part"], "totals": pa.array([to_bytes(x) for x in np.split(totals, ends[:-1])], pa.binary()),
                     "known": pa.array([known] + [0] * (len(ends) - 1), pa.int64())})


def _totals(asked: DataFrame, blocks: int, dealt: int, bits: int, kind: type[np.integer]) -> DataFrame:
    """(block, part, totals, known) for asks of ``blocks`` blocks a part, dealt by ``dealt`` of the ``bits`` bits that are needed."""
    if dealt == bits:
        def answer(group: pa.Table) -> pa.Table:
            codes, sums, place = _sum(group, kind)
            return _answers(group, sums[place], int(((codes & np.uint64(1) == 0) & (sums > 0)).sum()))

        return asked.groupBy("part").applyInArrow(answer, "block long, part long, totals binary, known long")

    groups, further = -(-blocks // MERGED), min(bits, dealt + DEAL_BITS)
    merged = F.col("part") * groups + F.pmod(F.xxhash64("block"), F.lit(groups))
    asked = write_table(asked.withColumn("merged", merged), output_dir(asked.sparkSession, "ngram_asks"))

    def merge(group: pa.Table) -> pa.Table:
        codes, sums, _ = _sum(group, kind)
        return pa.Table.from_batches([_deal(group["merged"][0].as_py(), codes, sums, further)])

    def pass_on(group: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found["part"].to_numpy())
        totals = np.concatenate([from_bytes(found["totals"][int(i)], np.int64) for i in order])
        return _answers(group, totals[_sum(group, kind)[2]], sum(found["known"].to_pylist()))

    asks = asked.groupBy("merged").applyInArrow(merge, "block long, part long, codes binary, counts binary")
    found = _totals(asks, groups, further, bits, np.int64)
    return asked.groupBy("merged").cogroup(found.groupBy("block")).applyInArrow(pass_on, "block long, part long, totals binary, known long")


def count_ngrams(blocks: DataFrame, ngrams: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(block, part, totals, known): for each block the corpus counts of its n-grams.

    ``ngrams`` gives a block's distinct codes in ascending order and its own count of each.  The totals of a block,
    put together by part, are in the same order.  ``known`` sums up, over all rows, to the number of distinct even
    codes with a count above 0.
    """
    size, n = blocks.agg(F.sum("bytes"), F.count("bytes")).first()
    bits = int((size or 0) // PART_BYTES).bit_length()
    dealt = min(bits, DEAL_BITS)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch.column(0), batch.column(1)):
                codes, counts = ngrams(unpack(docs))
                yield _deal(block.as_py(), codes, counts.astype(np.uint32), dealt)

    asked = blocks.select("block", "docs").mapInArrow(ask, "block long, part long, codes binary, counts binary")
    return write_table(_totals(asked, n, dealt, bits, np.uint32), output_dir(blocks.sparkSession, "ngram_totals"))


def with_totals(blocks: DataFrame, totals: DataFrame, work: Callable[[pa.RecordBatch, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """The rows that ``work`` makes of each block's documents and the corpus counts of its n-grams."""
    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        order = np.argsort(right["part"].to_numpy())
        found = [from_bytes(right["totals"][int(i)], np.int64) for i in order]
        return work(unpack(left["docs"][0]), np.concatenate([*found, np.empty(0, np.int64)]))

    return blocks.select("block", "docs").groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(meet, schema)
