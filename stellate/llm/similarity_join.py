"""Group documents whose sets of word runs overlap, exactly, without comparing all pairs.

Two sets with a Jaccard similarity of 0.75 differ in at most a quarter of the larger one's members.  So if the members
are put in one order for all sets, the rarest first, the first quarter and one more of each set have a member in
common: that prefix is all that has to be indexed.  Members that no other set has can't be shared and fill up most
prefixes, so most documents need no index entry at all.  For members that a large share of all documents has, one in
common says little; where they come into a prefix it is extended by one, and pairs of them are indexed instead.  The pairs
of a long prefix would be many more than its members, so large sets index these singly, and sets within reach of both
sizes do both and so meet either.

Every set is compared with the smallest one it shares an entry with, the hub.  Two sets that share an entry share its
hub, so what is left to compare lies around one hub.  Distances to the hub rule out most of that (the distance is a
metric), and sets that are already linked need no comparison.  The rest is compared in blocks of bounded size.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.components import connected_components
from stellate.llm.corpus_counts import count_ngrams, pack, with_totals
from stellate.llm.tokens import BASE, distinct, mix, runs, words_of
from stellate.sources.storage import output_dir, write_table

#: Words in a run, and the percentage of the union that two sets must share.
RUN = 5
PERCENT = 75
#: Members that more than this share of all documents has are indexed in pairs.
FREQUENT = 0.05
#: Larger sets index single members even if they are frequent: their pairs would be too many.
LARGE = 1000
#: Most sets of either side of a block.
BLOCK = 512
#: Bits of a member's hash that the corpus is asked for, the others being 0, which takes half the room.  Members that
#: share these bits are counted together: one may seem to be shared or frequent that isn't, which costs a little work
#: and hides nothing.
ASKED_BITS = 40


def sets_of(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(document, run) pairs, sorted, each once; a text with fewer words than a run has all of them as its only one."""
    t = words_of(docs.column("text"))
    codes, at = runs(t.code, t.row, RUN)
    rows, codes = [t.row[at]], [codes]
    count = np.bincount(t.row, minlength=len(t))[t.row] if len(t.row) else t.row
    for n in range(1, RUN):
        short = count == n
        code, at = runs(t.code[short], t.row[short], n)
        rows.append(t.row[short][at])
        codes.append(mix(code + np.uint64(n)))
    return distinct(np.concatenate(rows), np.concatenate(codes))


def _rounded(codes: np.ndarray, bits: int) -> np.ndarray:
    return codes >> np.uint64(64 - bits) << np.uint64(64 - bits)


def _ask(docs: pa.RecordBatch, bits: int = ASKED_BITS) -> tuple[np.ndarray, np.ndarray]:
    codes = np.sort(_rounded(sets_of(docs)[1], bits))
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.empty(0, np.int64)
    return codes[first], np.diff(np.append(first, len(codes)))


def index_sets(df: DataFrame, text: str, doc_id: str) -> DataFrame:
    """(doc_id, n, whole, shared, entries) of every row: size and hash of its set, members that others have, index entries.

    ``shared`` is null where the prefix shows that nothing can be similar.
    """
    blocks = pack(df.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")), "text")
    bits = ASKED_BITS
    frequent = max(2.0, FREQUENT * (blocks.agg(F.sum("n_docs")).first()[0] or 0))

    def index(docs: pa.RecordBatch, totals: np.ndarray) -> pa.Table:
        row, code = sets_of(docs)
        asked = _rounded(code, bits)
        held = totals[np.searchsorted(np.unique(asked), asked)]
        size = np.bincount(row, minlength=docs.num_rows)
        spare = size - -(-PERCENT * size // 100)
        alone = np.bincount(row, held == 1, docs.num_rows).astype(np.int64)
        live = (size > 0) & (alone <= spare)
        keep = live[row] & (held > 1)
        row, code, held = row[keep], code[keep], held[keep]
        first = np.searchsorted(row, np.arange(docs.num_rows + 1))
        whole, shared, entries = [], [], []
        for i in range(docs.num_rows):
            if not live[i]:
                whole.append(None), shared.append(None), entries.append(None)
                continue
            mine, often = code[first[i]:first[i + 1]], held[first[i]:first[i + 1]]
            order = np.lexsort((mine, often))
            rare = mine[order][often[order] <= frequent]
            need = spare[i] + 1 - alone[i]
            use = rare[:need]
            if len(use) < need and size[i] > 1:
                common = mine[order][len(rare):][:need - len(use) + 1]
                if 100 * size[i] > PERCENT * LARGE:
                    use = np.concatenate([use, common])
                if PERCENT * size[i] <= 100 * LARGE:
                    a, b = np.triu_indices(len(common), 1)
                    use = np.concatenate([use, mix(common[a] * np.uint64(BASE) + common[b])])
            whole.append(int(mix(np.array([mix(mine).sum() + np.uint64(size[i])], np.uint64)).view(np.int64)[0]) if not alone[i] else None)
            shared.append(mine.view(np.int64)), entries.append(use.view(np.int64))
        return pa.table({"doc_id": docs.column("doc_id").cast(pa.int64()), "n": size, "whole": pa.array(whole, pa.int64()),
                         "shared": pa.array(shared, pa.list_(pa.int64())), "entries": pa.array(entries, pa.list_(pa.int64()))})

    found = with_totals(blocks, count_ngrams(blocks, partial(_ask, bits=bits)), index, "doc_id long, n long, whole long, shared array<long>, entries array<long>")
    # A set with members of its own has no equal; its document stands for it.
    return write_table(found.withColumn("whole", F.coalesce("whole", F.xxhash64("doc_id", "n", "shared", F.lit("alone")))), output_dir(df.sparkSession, "word_run_sets"))


def links_to_hubs(sets: DataFrame) -> DataFrame:
    """(node, hub, distance): every set with the smallest set of each of its index entries, and their Jaccard distance."""
    entries = sets.select("node", F.explode("entries").alias("entry"))
    hubs = entries.groupBy("entry").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last").select("entry", "hub")
    pairs = entries.join(hubs, "entry").where("node != hub").select("node", "hub").distinct()
    side = lambda name: sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("shared").alias(f"shared_{name}"))
    both = F.size(F.array_intersect("shared_node", "shared_hub"))
    return pairs.join(side("node"), "node").join(side("hub"), "hub").select("node", "hub", both.alias("both"), (F.col("n_node") + F.col("n_hub") - both).alias("either"))


def compare_block(left: list, right: list | None) -> list[tuple[int, int]]:
    """Links (a, b) between sets (node, root, n, members) of two blocks, or within one, enough to connect what is similar."""
    others = left if right is None else right
    members = np.concatenate([o[3] for o in others])
    known, place = np.unique(members, return_inverse=True)
    start = np.cumsum([0] + [len(o[3]) for o in others])[:-1]
    sizes, roots = np.array([o[2] for o in others]), np.array([o[1] for o in others])
    links = []
    for k, (node, root, n, mine) in enumerate(left):
        has = np.zeros(len(known) + 1, np.int32)
        at = np.minimum(np.searchsorted(known, mine), len(known) - 1)
        has[at[known[at] == mine]] = 1
        both = np.add.reduceat(has[place], start)
        similar = 100 * both >= PERCENT * (n + sizes - both)
        if right is None:
            similar[:k + 1] = False
        for j in np.flatnonzero(similar & (roots != root)):
            if roots[j] != root:
                links.append((node, others[j][0]))
                old = roots[j]
                roots[roots == old] = root
                if right is None:
                    left[k + 1:] = [(o[0], root if o[1] == old else o[1], *o[2:]) for o in left[k + 1:]]
    return links


def links_around_hubs(sets: DataFrame, hubs: DataFrame, roots: DataFrame) -> DataFrame:
    """Links (a, b) between sets around one hub that the links to hubs leave unconnected."""
    distance = 1 - F.col("both") / F.col("either")
    rooted = hubs.join(roots.withColumnRenamed("root", "own"), "node", "left").join(
        roots.select(F.col("node").alias("hub"), F.col("root").alias("hubs")), "hub", "left").select(
        "hub", "node", distance.alias("far"), F.coalesce("own", "node").alias("root"), F.coalesce("hubs", "hub").alias("hub_root"))
    apart = F.col("root") != F.col("hub_root")
    reach = 1 - PERCENT / 100 + 1e-9
    around = rooted.groupBy("hub").agg(F.min(F.when(apart, F.col("far"))).alias("near"), F.count(F.lit(1)).alias("all")).where("near is not null and all > 1")
    # What is linked to the hub matters only within reach of the nearest set that isn't.
    left = rooted.join(around.select("hub", "near"), "hub").where(apart | (F.col("far") >= F.col("near") - reach))
    left = write_table(left.select("hub", "node", "root", apart.alias("apart")), output_dir(sets.sparkSession, "similar_around"))
    blocks = left.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("all")).where("all > 1").drop("all")
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = left.join(blocks, "hub").withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "hub", "node", "root", "mine", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        rows = [(a, b, n, s) for a, b, n, s in zip(*(group[c].to_pylist() for c in ("node", "root", "n")), (x.values.to_numpy() for x in group["shared"]))]
        first = group["mine"].to_numpy() == group["i"].to_numpy()
        left, right = [r for r, x in zip(rows, first) if x], [r for r, x in zip(rows, first) if not x]
        one = group["i"][0].as_py() == group["j"][0].as_py()
        links = compare_block(left, None if one else right) if left and (one or right) else []
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return dealt.join(sets.select("node", "n", "shared"), "node").groupBy("hub", "i", "j").applyInArrow(compare, "a long, b long")


def similar_documents(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: the size of its set and the smallest id that links lead to.

    Words are compared with A to Z in lower case.  Documents without a word have an empty set and no links; equal sets
    are linked; repeated rows get a row each, and rows that repeat an id with another text each get their own
    component.  Ids are longs; other columns don't matter.
    """
    spark = df.sparkSession
    found = index_sets(df, text, doc_id)
    # Equal sets are compared once.
    sets = found.where("shared is not null").groupBy(F.col("whole").alias("node")).agg(
        F.min("doc_id").alias("least"), F.first("n").alias("n"), F.first("shared").alias("shared"), F.first("entries").alias("entries"))
    sets = write_table(sets, output_dir(spark, "distinct_sets"))
    hubs = write_table(links_to_hubs(sets), output_dir(spark, "similar_hubs"))
    links = hubs.where(100 * F.col("both") >= PERCENT * F.col("either")).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    roots = connected_components(links)
    more = links_around_hubs(sets, hubs, roots)
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    named = sets.select("node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.join(named.groupBy("root").agg(F.min("least").alias("component_id")), "root").select(F.col("node").alias("whole"), "component_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), "whole").join(names, "whole", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
