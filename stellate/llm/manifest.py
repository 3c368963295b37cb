"""A Merkle manifest of a dataset: one root hash that vouches for every row, and a proof for each row.

The rows of a group, in order, are the leaves of a tree; every three consecutive nodes are hashed into one, until one is
left, the group's root.  The groups' roots are hashed into the manifest's root in the same way.

A node is labelled with the interval of leaf ranks that it covers.  Intervals nest, so ancestors are found by a
containment join and no tree is walked: six levels at a time form a bucket of levels, whose nodes are kept as one row for
every 729 consecutive nodes, and a node joins the row whose interval holds its own.  Within a parent's interval, what the
node doesn't cover are its siblings.  The path above a row is attached once, from the top down, before the rows below it
are; so the leaves take part in a single join, whatever the height of the tree, and a hot group is split like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.operators.identity import assign_dense_keys
from stellate.sources.storage import output_dir, write_table

#: Children of a node, levels in a bucket, and nodes on the lowest level that a row of the bucket holds.
FAN = 3
LEVELS = 6
SPAN = FAN ** LEVELS

_STEP = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated parts, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: str | Column) -> Column:
    """The digest of a row: each value as its UTF-8 bytes' number, a colon and the value, or a hyphen for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _parents(level: Column) -> Column:
    """The digests of every run of three nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(level, i * FAN + 1, FAN), ""), 256))


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The buckets of levels above ``nodes`` (tree, lo, hi, n, digest), the lowest first.

    ``lo`` and ``hi`` bound the leaf ranks that a node covers, and ``n`` is the number of such nodes in its tree.  A row
    of a bucket has the interval of up to 729 nodes, and ``levels``: their digests, those of their parents, and so on.
    """
    buckets, unit = [], 1
    while True:
        place = F.floor(F.col("lo") / (unit * SPAN)).alias("place")
        rows = nodes.groupBy("tree", place).agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.first("n").alias("n"),
            F.transform(F.array_sort(F.collect_list(F.struct("lo", "digest"))), lambda x: x["digest"]).alias("_0"))
        for k in range(LEVELS):  # a level is hashed on as long as the tree has several nodes there
            rows = rows.withColumn(f"_{k + 1}", F.when(F.col("n") > FAN ** k, _parents(F.col(f"_{k}"))))
        levels = F.array_compact(F.array(*[f"_{k}" for k in range(LEVELS + 1)]))
        bucket = write_table(rows.select("tree", "place", "lo", "hi", "n", levels.alias("levels")), output_dir(nodes.sparkSession, "merkle_nodes"))
        buckets.append(bucket)
        if (bucket.agg(F.max("n")).first()[0] or 0) <= SPAN:
            return buckets
        unit *= SPAN
        nodes = bucket.select("tree", "lo", "hi", F.ceil(F.col("n") / SPAN).alias("n"), F.element_at("levels", -1)[0].alias("digest"))


def roots(buckets: list[DataFrame]) -> DataFrame:
    """(tree, root) of every tree."""
    return buckets[-1].select("tree", F.element_at("levels", -1)[0].alias("root"))


def attach(nodes: DataFrame, bucket: DataFrame, depth: int) -> DataFrame:
    """``nodes`` with ``path``, their siblings on every level up to the root, and the other columns of ``bucket``'s rows.

    ``depth`` is the bucket's place, 0 for the lowest.
    """
    unit = SPAN ** depth
    above = bucket.select(F.col("tree").alias("_tree"), F.col("place").alias("_over"), F.col("lo").alias("_lo"), F.col("levels").alias("_levels"),
                          F.col("path").alias("_path"), *[c for c in bucket.columns if c not in ("tree", "place", "lo", "hi", "n", "levels", "path")])
    joined = nodes.join(above, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("lo") / (unit * SPAN)) == F.col("_over")))
    at = ((F.col("lo") - F.col("_lo")) / unit).cast("int")
    steps = []
    for k in range(LEVELS):
        own, parent = F.floor(at / FAN ** k).cast("int"), F.floor(at / FAN ** (k + 1)).cast("int")
        level, left = F.get("_levels", F.lit(k)), own - parent * FAN
        siblings = F.struct(F.array_join(F.slice(level, parent * FAN + 1, left), "").alias("before"),
                            F.array_join(F.slice(level, own + 2, FAN - 1 - left), "").alias("after"))
        steps.append(F.when(F.size("_levels") > k + 1, siblings))
    path = F.concat(F.array_compact(F.array(*steps)), "_path")
    return joined.withColumn("path", path).drop("_tree", "_over", "_lo", "_levels", "_path")


def attach_down(nodes: DataFrame, buckets: list[DataFrame], top: DataFrame) -> DataFrame:
    """``nodes`` with their paths through all buckets; ``top`` is the highest with ``path`` and whatever else goes down."""
    for depth in range(len(buckets) - 1, 0, -1):
        top = attach(buckets[depth - 1], top, depth)
    return attach(nodes, top, 0)


def prove_rows(df: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """``df`` with ``subroot`` and ``root``, the digests of its group's tree and of the manifest, and ``path``.

    ``leaf`` holds the rows' digests (see :func:`leaf_digest`), ``order`` their order in the group; rows that share it are
    ordered by digest, and repeated rows are leaves of their own.  Groups go by code point, the NULL one first.  ``path``
    lists, for every level from the leaf up, the digests before and after its node in the run of three.  Columns of
    ``df`` with the added names are replaced; an empty table stays empty.
    """
    spark = df.sparkSession
    mine = [c for c in df.columns if c not in ("subroot", "root", "path")]
    rows = write_table(df.select(F.struct(*mine).alias("row"), F.col(group).alias("grp"), F.col(order).alias("ord"), F.col(leaf).alias("digest")),
                       output_dir(spark, "merkle_leaves"))
    numbered = assign_dense_keys(rows, ["grp", "ord", "digest"], "nth", start=0)
    # Groups are numbered in their order; the counts give each one's first leaf.
    groups = write_table(assign_dense_keys(rows.groupBy("grp").agg(F.count(F.lit(1)).alias("n")), ["grp"], "tree", start=0), output_dir(spark, "merkle_groups"))
    firsts = numbered.groupBy("grp").agg(F.min("nth").alias("first"))
    groups = groups.join(firsts, groups["grp"].eqNullSafe(firsts["grp"])).select(groups["grp"].alias("_grp"), "tree", "n", "first")
    rank = F.col("nth") - F.col("first")
    leaves = numbered.join(groups, numbered["grp"].eqNullSafe(F.col("_grp"))).select(
        "row", "tree", rank.alias("lo"), (rank + 1).alias("hi"), "n", "digest")
    leaves = write_table(leaves, output_dir(spark, "merkle_ranks"))
    trees = grow(leaves.drop("row"))

    subroots = roots(trees)
    heads = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("lo"), (F.col("tree") + 1).alias("hi"), F.lit(subroots.count()).alias("n"), F.col("root").alias("digest"))
    upper = grow(heads)
    top = upper[-1].withColumns({"path": F.array().cast(_STEP), "root": F.element_at("levels", -1)[0]})
    headed = attach_down(heads, upper, top).select(F.col("lo").alias("_of"), "path", "root", F.col("digest").alias("subroot"))
    top = trees[-1].join(headed, F.col("tree") == F.col("_of")).drop("_of")
    return attach_down(leaves, trees, top).select("row.*", "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """One digest for a whole path."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's digest leads to along a path: the manifest's root only if the row is the one it was made of."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["before"], node, s["after"]))
