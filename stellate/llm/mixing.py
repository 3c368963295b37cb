"""Mix sources to target weights by repeating or thinning their documents.

The words of each source are totalled, the weights are turned into target sizes (no source may be repeated more often
than a limit, and what it can't take goes to the others), and the target over the size is the source's repetition
rate.  A document is then taken floor(rate) times, plus once more with the fraction as its probability; the draw is a
hash of the document's id and a seed, so that reruns agree and no state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.columns import uniform, without
from stellate.operators.identity import assign_dense_keys
from stellate.sources.storage import output_dir, write_table


def cycled_weights(sources: DataFrame, source: str, cycle: list[float]) -> DataFrame:
    """(source, weight): the weights of ``cycle`` in turn, sources by code point, the null source last."""
    last = F.col(source).isNull().alias("_null")
    numbered = assign_dense_keys(sources.select(source, last), ["_null", source], "_n", start=0)
    return numbered.select(source, F.get(F.array(*[F.lit(float(w)) for w in cycle]), (F.col("_n") % len(cycle)).cast("int")).alias("weight"))


def fill_targets(totals: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to (source_size, weight) rows: ``share`` of all sizes dealt out by weight.

    No target exceeds ``most`` times its source's size; the excess is dealt out again by weight until none does.
    Only two sums a step come to the driver, however many sources there are.
    """
    limit, capped = most * F.col("source_size"), -1
    budget = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        spent, free, n = totals.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if n == capped or not free:
            break
        level, capped = (budget - (spent or 0)) / free, n
    return totals.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")) if free else limit.cast("double"))


def plan_mix(df: DataFrame, weights: DataFrame, totals: DataFrame, share: float = 1.5, most: float = 2.0,
             source: str = "source", doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """``df`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    ``totals`` has the size of each source, ``weights`` its weight.  The null source is one of its own, a source of
    size 0 gets target 0, rows that repeat an id are drawn alike, and an empty table stays empty.  Columns of ``df``
    with the added names are replaced.
    """
    df = without(df, "source_size", "target", "copies")
    mine = lambda t: t.withColumnRenamed(source, "_source")
    goals = write_table(mine(totals).join(mine(weights).withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s"))).drop("_s"),
                        output_dir(df.sparkSession, "mix_sources"))
    goals = fill_targets(goals, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(rate) + (uniform(doc_id, seed=seed) < rate - F.floor(rate)).cast("long")
    return df.join(goals, df[source].eqNullSafe(goals["_source"])).select(
        *[df[c] for c in df.columns], "source_size", "target", copies.alias("copies"))


def mix_sources(df: DataFrame, size: str, cycle: list[float], share: float = 1.5, most: float = 2.0,
                source: str = "source", doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """:func:`plan_mix` with the sources' sizes taken from column ``size`` and their weights from ``cycle`` in turn."""
    spark = df.sparkSession
    totals = write_table(df.groupBy(source).agg(F.sum(size).cast("long").alias("source_size")), output_dir(spark, "mix_totals"))
    weights = cycled_weights(totals, source, cycle)
    return plan_mix(df, weights, totals, share, most, source, doc_id, seed)


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` say, without the columns of the plan."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.withColumn("_copy", times).drop("_copy", "source_size", "target", "copies")
