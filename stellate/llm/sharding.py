"""Split a table into shards of nearly equal size by range-partitioning it at sampled splitters.

Rows are ordered by a numeric key (by default a hash of the text, which mixes the rows and keeps equal texts side by
side).  A size-weighted sample of keys gives the quantile boundaries of many small ranges, each a fraction of a shard.
The exact size of every range is then measured, a range that turns out overfull is subdivided by a hash of the key, and
neighbouring ranges fill the shards in turn.  A key that fills a range alone (one may hold a third of all rows) has that
range for itself, and only there a hash of the row's identity tears equal keys apart.

The rows move once, in pieces that no single key can swell; what is planned on the driver or broadcast is a few
numbers for each range, and the number of ranges is a parameter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.llm.columns import uniform, without
from stellate.sources.storage import output_dir, write_table

#: Ranges planned for each shard, and sampled keys for each range.
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 32


def boundaries(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys that part ``rows`` (key, tie, size) into about ``ranges`` of much the same size, ascending, each once."""
    drawn = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / total)
    times = F.floor(drawn + uniform("key", "tie", seed=1)).cast("int")
    sample = rows.select("key", times.alias("times")).where("times > 0").select(
        "key", F.explode(F.array_repeat(F.lit(1), F.col("times"))))
    steps = [i / ranges for i in range(1, ranges)]
    found = sample.agg(F.percentile_approx("key", steps, 20 * ranges)).first()[0] or []
    # A key that fills a range gets one of its own, up to the next key.
    heavy = {a + 1 for a, b in zip(found, found[1:]) if a == b < (1 << 63) - 1}
    return sorted({*found, *heavy})


def with_range(df: DataFrame, name: str, key: str, splitters: list[int]) -> DataFrame:
    """Adds how many splitters are not above the key, found by halving the sorted list."""
    listed = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<bigint>") if splitters else F.array().cast("array<bigint>")
    df = df.withColumn(name, F.lit(0))
    for step in reversed([1 << i for i in range(len(splitters).bit_length())]):
        up = F.coalesce(F.get(listed, F.col(name) + (step - 1)) <= F.col(key), F.lit(False))
        df = df.withColumn(name, F.col(name) + F.when(up, step).otherwise(0))
    return df


def shard_by_size(df: DataFrame, size: Column, key: Column, tie: Column, shards: int = 24) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless place in its shard.

    ``size`` is a row's positive size, ``key`` a whole number of at most 53 bits to order by (quantiles are doubles), ``tie`` a value that tells rows of one key apart.
    Shards differ in size by about a range (a thirty-second of a shard) or by the largest row, whichever is more.
    Rows with an equal key stay in one shard unless they fill more than a range.  Null keys sort first, null sizes
    count as 0, an empty table stays empty, repeated rows each get a slot of their own, and columns of ``df`` named
    shard or slot are replaced.
    """
    spark = df.sparkSession
    df = without(df, "shard", "slot")
    facts = [F.coalesce(key, F.lit(-(1 << 63))).alias("key"), F.xxhash64(tie).alias("tie"),
             F.coalesce(size, F.lit(0)).cast("long").alias("size")]
    rows = write_table(df.select(*facts), output_dir(spark, "shard_keys"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    if not total:
        splitters = []
    else:
        splitters = boundaries(rows, total, shards * RANGES_PER_SHARD)
    usual = max(1, total // (shards * RANGES_PER_SHARD))

    def placed(frame: DataFrame, k: str, t: str) -> DataFrame:
        """Adds the range and, from ``parts``, the part of an overfull range."""
        return with_range(frame, "_range", k, splitters).join(F.broadcast(parts), "_range", "left").withColumn(
            "_part", F.coalesce(F.pmod(F.when(F.col("_single"), F.xxhash64(t)).otherwise(F.xxhash64(k)), F.col("_parts")), F.lit(0))).drop("_parts", "_single")

    # A row for each range at most: bounded by the parameters above, so it can be broadcast.
    parts = with_range(rows, "_range", "key", splitters).groupBy("_range").agg(
        F.sum("size").alias("_size"), (F.min("key") == F.max("key")).alias("_single")).where(
        F.col("_size") > 2 * usual).select("_range", F.ceil(F.col("_size") / usual).alias("_parts"), "_single")
    parts = write_table(parts, output_dir(spark, "shard_parts"))
    pieces = placed(rows, "key", "tie").groupBy("_range", "_part").agg(
        F.sum("size").alias("_size"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("_size").over(before), F.lit(0)) + F.col("_size") / 2
    pieces = pieces.withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
    within = Window.partitionBy("shard").orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    plan = write_table(pieces.select("_range", "_part", "shard", F.coalesce(F.sum("_rows").over(within), F.lit(0)).alias("_first")),
                       output_dir(spark, "shard_plan"))

    keyed = placed(df.select(F.struct(*df.columns, F.lit(None).alias("_")).alias("_row"), facts[0].alias("_key"), facts[1].alias("_tie")), "_key", "_tie")
    nth = F.row_number().over(Window.partitionBy("_range", "_part").orderBy("_key", "_tie"))
    return keyed.withColumn("_nth", nth).join(F.broadcast(plan), ["_range", "_part"]).select(
        *[F.col(f"_row.`{c}`").alias(c) for c in df.columns], "shard", (F.col("_first") + F.col("_nth") - 1).cast("long").alias("slot"))


def shard_documents(df: DataFrame, shards: int = 24, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Shards of nearly equal bytes: a document counts as its UTF-8 bytes plus 8, and equal texts stay together."""
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 8
    return shard_by_size(df, size, F.shiftright(F.xxhash64(text), 11), F.col(doc_id), shards)
