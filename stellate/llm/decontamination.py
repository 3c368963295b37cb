"""Find documents that contain benchmark items, also in pieces and in another order, by greedy string tiling.

Tiling covers a benchmark item with the longest passages that it shares with a document, each word once, until no
passage of the least length is left.  The share of the item's words under tiles is its coverage.  Unlike counting
common word runs it copes with reordered passages, and doesn't count a passage twice.

Documents and items are first joined on hashed runs of ``LEAST_RUN`` words; only pairs with such a seed are tiled.
Benchmark items are a stated query set: they are read in blocks of bounded size, each of which is broadcast and held
against all documents where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.tokens import BASE, distinct, mix, powers, runs, slices, words_of
from stellate.llm.workers import ship_package

#: Words in the shortest tile, and the share of an item's words that must lie under tiles.
LEAST_RUN = 5
COVERAGE = 0.6
#: Bytes of benchmark text in a block.
BLOCK_BYTES = 8 << 20


def common_runs(a: np.ndarray, b: np.ndarray, free_a: np.ndarray, free_b: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of ``length`` free words of ``a`` that are in ``b`` too, by rolling hashes: (place, first, end, places of b).

    A run's places in ``b`` are those from ``first`` to ``end`` of the last array, which lists each place of ``b`` once.
    """
    def rolled(codes: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        power = powers(BASE, len(codes) + 1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[:-1], dtype=np.uint64)])
        used = np.concatenate([[0], np.cumsum(~free)])
        at = np.flatnonzero(used[length:] == used[:-length])
        # Multiplied up to one common power, equal runs have equal hashes wherever they begin.
        return at, (total[at + length] - total[at]) * power[len(codes) - at]

    at_a, hash_a = rolled(a, free_a)
    at_b, hash_b = rolled(b, free_b)
    hash_a = hash_a * np.uint64(pow(BASE, max(0, len(b) - len(a)), 1 << 64))
    hash_b = hash_b * np.uint64(pow(BASE, max(0, len(a) - len(b)), 1 << 64))
    order = np.argsort(hash_b, kind="stable")
    low, high = (np.searchsorted(hash_b[order], hash_a, side) for side in ("left", "right"))
    found = low < high
    return at_a[found], low[found], high[found], at_b[order]


def tile(item: np.ndarray, text: np.ndarray, least: int = LEAST_RUN) -> int:
    """How many words of ``item`` greedy tiles cover, the longest common free run first."""
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    covered, longest = 0, min(len(item), len(text))
    while longest >= least and len((found := common_runs(item, text, free_item, free_text, least))[0]):
        length = least
        while length < longest:  # a longer common run has all shorter ones in it, so the length is found by halving
            middle = (length + longest + 1) // 2
            runs_there = common_runs(item, text, free_item, free_text, middle)
            if len(runs_there[0]):
                length, found = middle, runs_there
            else:
                longest = middle - 1
        # Each run takes the first place that is left, and a place once taken is never looked at again.  All runs have one
        # length and were free before, so a run is free as long as both its ends are.
        taken, before = {}, covered
        for i, low, high in zip(*(x.tolist() for x in found[:3])):
            if not (free_item[i] and free_item[i + length - 1]):
                continue
            at = taken.get(low, low)
            while at < high and not (free_text[found[3][at]] and free_text[found[3][at] + length - 1]):
                at += 1
            taken[low] = at
            if at < high and np.array_equal(item[i:i + length], text[found[3][at]:found[3][at] + length]):
                free_item[i:i + length] = free_text[found[3][at]:found[3][at] + length] = False
                covered += length
        if covered == before:  # equal hashes of different runs
            longest = length - 1
    return covered


def read_block(items: DataFrame, text: str, item_id: str) -> tuple:
    """The items of a block with a word: ids, word hashes, and their runs sorted by hash with the item that has them."""
    found = items.select(F.col(item_id), F.coalesce(F.col(text), F.lit("")).alias("text")).toArrow().combine_chunks()
    codes, ids = [], found.column(0).to_pylist()
    for _, part in slices(found.column(1).combine_chunks()):
        t = words_of(part)
        codes += np.split(t.code, np.searchsorted(t.row, np.arange(1, len(part))))
    row = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    # An item shorter than a tile is sought as a whole.
    seeds, of = [], []
    for n in {min(LEAST_RUN, len(c)) for c in codes if len(c)}:
        mine = np.isin(row, [i for i, c in enumerate(codes) if min(LEAST_RUN, len(c)) == n])
        h, at = runs(np.concatenate(codes)[mine], row[mine], n)
        seeds.append(mix(h + np.uint64(n)))
        of.append(row[mine][at])
    # Each item has a seed once, however often it repeats it.
    of, seeds = distinct(*(np.concatenate(x) if x else np.empty(0, t) for x, t in ((of, np.int64), (seeds, np.uint64))))
    order = np.argsort(seeds, kind="stable")
    return ids, codes, seeds[order], of[order]


def find_contaminated(df: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, text: str = "text",
                      doc_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """(doc_id, item_id, covered, item_words, coverage) for each document and item with at least ``coverage``.

    Null and empty texts and items match nothing; repeated rows give repeated results; other columns don't matter.
    Documents are searched whole.  A match needs a common run of five words, or the whole item if it is shorter.
    """
    spark = df.sparkSession
    ship_package(spark)
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    kind = dict(df.dtypes)[doc_id], dict(benchmark.dtypes)[item_id]
    schema = f"doc_id {kind[0]}, item_id {kind[1]}, covered int, item_words int, coverage double"
    result = None
    for block in range(blocks):
        part = benchmark if blocks == 1 else benchmark.where(F.pmod(F.xxhash64(item_id), F.lit(blocks)) == block)
        ids, codes, seeds, of = read_block(part, item_text, item_id)
        shared = spark.sparkContext.broadcast((ids, codes, seeds, of))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, codes, seeds, of = shared.value
            lengths = sorted({min(LEAST_RUN, len(c)) for c in codes if len(c)})
            for batch in batches:
                for at, column in slices(batch.column(1)):
                    t = words_of(column)
                    pairs = set()
                    for n in lengths:
                        h, where = runs(t.code, t.row, n)
                        rows, h = distinct(t.row[where], mix(h + np.uint64(n)))
                        low = np.searchsorted(seeds, h)
                        hit = np.flatnonzero(seeds[np.minimum(low, len(seeds) - 1)] == h)
                        for row, x, y in zip(rows[hit], low[hit], np.searchsorted(seeds, h[hit], "right")):
                            pairs.update((int(row), int(i)) for i in of[x:y])
                    found = []
                    for row, i in sorted(pairs):
                        a, b = np.searchsorted(t.row, [row, row + 1])
                        covered = tile(codes[i], t.code[a:b], min(LEAST_RUN, len(codes[i])))
                        if covered >= coverage * len(codes[i]):
                            found.append((batch.column(0)[at + row].as_py(), ids[i], covered, len(codes[i]), covered / len(codes[i])))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), types)], names)

        types = [df.select(doc_id).limit(0).toArrow().schema.field(0).type, benchmark.select(item_id).limit(0).toArrow().schema.field(0).type,
                 pa.int32(), pa.int32(), pa.float64()]
        names = ["doc_id", "item_id", "covered", "item_words", "coverage"]
        found = df.select(doc_id, text).mapInArrow(search, schema)
        result = found if result is None else result.unionByName(found)
    return result
