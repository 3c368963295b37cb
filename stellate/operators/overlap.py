"""Find the groups whose members overlap most, without making a row for every pair of groups.

A member of many groups belongs to the square of that number of pairs.  Here each member's list of groups goes to the
blocks of groups it touches, and a block counts its pairs in one table of bounded size, a member at a time.  So
neither a busy member nor a popular group decides how much memory a task takes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.operators.identity import assign_dense_keys
from stellate.sources.storage import write_table

#: Most pairs of groups that a block counts, pairs that are counted at once, and the blocks that small inputs get.
BLOCK_PAIRS = 1 << 25
AT_ONCE = 1 << 20
LEAST_BLOCKS = 48


def closest_groups(follows: DataFrame, member: str, group: str, k: int, target: str) -> DataFrame:
    """(group, rank, related_id, shared, similarity): the ``k`` groups that share most of their members with each group.

    ``follows`` has each (member, group) once.  Similarity is the shared part of all members of both; the smaller group
    comes first among equals.  Intermediate tables go below ``target``.
    """
    sizes = write_table(follows.groupBy(group).agg(F.count(F.lit(1)).cast("int").alias("size")), f"{target}/_sizes")
    places = write_table(assign_dense_keys(sizes, [group], "place", start=0).withColumn("place", F.col("place").cast("int")), f"{target}/_places")
    n, k, at_once = places.count(), max(k, 0), AT_ONCE
    blocks = max(1, min(n, max(LEAST_BLOCKS, -(-n * n // BLOCK_PAIRS))))

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = None
        for batch in batches:
            if shared is None:
                block = batch.column("block")[0].as_py()
                own = np.arange(block, n, blocks)
                shared, size = np.zeros(len(own) * n, np.int32), np.zeros(n, np.int64)
            place = batch.column("places").flatten().to_numpy().astype(np.int64)
            size[place] = batch.column("sizes").flatten().to_numpy()
            length = batch.column("places").value_lengths().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(length)), length)
            mine = np.flatnonzero(place % blocks == block)
            first, many = (np.cumsum(length) - length)[row[mine]], length[row[mine]]
            for part in np.split(np.arange(len(mine)), np.flatnonzero(np.diff(np.cumsum(many) // at_once)) + 1):
                m = many[part]
                other = place[np.repeat(first[part] - np.cumsum(m) + m, m) + np.arange(m.sum())]
                np.add.at(shared, np.repeat(place[mine[part]] // blocks * n, m) + other, 1)
        for i, a in enumerate(own):
            counts = shared[i * n:(i + 1) * n]
            counts[a] = 0
            other = np.flatnonzero(counts)
            both = counts[other].astype(np.int64)
            similarity = both / (size[a] + size[other] - both)
            if 0 < k < len(other):
                near = similarity >= np.partition(similarity, -k)[-k]
                other, both, similarity = other[near], both[near], similarity[near]
            best = np.lexsort((other, -similarity))[:k]
            yield pa.record_batch({"place": np.full(len(best), a, np.int32), "rank": np.arange(1, len(best) + 1, dtype=np.int32),
                                   "related": other[best].astype(np.int32), "shared": both[best], "similarity": similarity[best]})

    lists = follows.join(places, group).groupBy(member).agg(F.collect_list(F.struct("place", "size")).alias("all")).where(F.size("all") > 1)
    dealt = lists.select(F.explode(F.array_distinct(F.transform("all.place", lambda p: p % blocks))).alias("block"),
                         F.col("all.place").alias("places"), F.col("all.size").alias("sizes"))
    found = dealt.repartition(blocks, "block").groupBy("block").applyInArrow(closest, "place int, rank int, related int, shared long, similarity double")
    named = lambda place, name: places.select(F.col("place").alias(place), F.col(group).alias(name))
    return found.join(named("place", group), "place").join(named("related", "related_id"), "related").select(group, "rank", "related_id", "shared", "similarity")
