"""Find lines that repeat an earlier line of any document, up to one word put in, left out or exchanged.

Two lines are that close exactly if they become equal once at most one word is deleted from each (at the same place, if
both lose one).  All such variants of a line, its deletion neighbourhood, are hashed and joined on equality; for each
key only the earliest line is kept, by an aggregate that Spark combines before the shuffle, so a line with any number
of near copies never makes pairs.

A hash can deceive, so the words of a near line and of the one it repeats are compared before it is reported.

Most lines have no near copy.  One edit leaves the first or the second half of a line intact, so lines that share
neither half with another line are set aside first, and variants are made of the rest alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.llm.columns import text_of, words
from stellate.sources.storage import output_dir, write_table

#: Bits of the filter that keeps lines without a near copy from being moved.
FILTER_BITS = 1 << 24
#: More lines than any text has.
LINES = 1 << 31


def read_lines(df: DataFrame, text: str, doc_id: str, least_words: int) -> DataFrame:
    """(place, n, whole, h0 to h3, said) of every line with a word; h0 to h3 are null in lines under ``least_words``.

    ``place`` is one number, ordered by document id and then line, because Spark takes the least of numbers in a hash
    table but has to sort all rows to take the least of structs.
    """
    lines = df.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text_of(text), "\n")).alias("line_no", "line"))
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(LINES).cast("decimal(11,0)") + F.col("line_no")
    # Words come out of an explode of their own, or Spark would split each line once to filter and once more to hash.
    lines = lines.where(F.length("line") > 0).select(place.cast("decimal(38,0)").alias("place"), F.explode(F.array(words("line"))).alias("said"))
    lines = lines.withColumn("n", F.size("said")).where("n > 0")
    part = lambda begin, length: F.slice("said", begin, length)
    halves = []
    for n in (F.col("n"), F.col("n") - 1):  # a line with one word more has these halves as well
        half = F.floor(n / 2).cast("int")
        halves += [F.xxhash64(F.lit(0), n, part(F.lit(1), half)), F.xxhash64(F.lit(1), n, part(F.col("n") - (n - half) + 1, n - half))]
    return lines.select("place", "n", F.xxhash64("said").alias("whole"),
                        *[F.when(F.col("n") >= least_words, h).alias(f"h{i}") for i, h in enumerate(halves)], "said")


def line_at(place: str) -> tuple[Column, Column]:
    """The document id and the line number of a ``place``."""
    line = F.pmod(F.col(place), F.lit(LINES).cast("decimal(38,0)"))
    return ((F.col(place) - line) / F.lit(LINES)).cast("long"), line.cast("int")


def possibly_in(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``few``, so that a join after it moves less.

    The keys are marked in bitmaps of ``FILTER_BITS`` bits altogether, 2 MB, which are broadcast.
    """
    spot = F.pmod(F.col(key), F.lit(FILTER_BITS))
    marked = few.groupBy(F.bitmap_bucket_number(spot + 1).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot + 1)).alias("_bits"))
    at = F.bitmap_bit_position(spot + 1).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(marked), F.bitmap_bucket_number(spot + 1) == F.col("_bucket"))
    return found.where(F.getbit(byte, at % 8) == 1).drop("_bucket", "_bits")


def within_one_word(a: str, b: str) -> Column:
    """Whether two word arrays are equal up to one word put in, left out or exchanged: what they share from both ends says so."""
    def shared(x: Column, y: Column) -> Column:
        at = F.array_position(F.zip_with(x, y, lambda p, q: F.coalesce(p == q, F.lit(False))), False)
        return F.when(at > 0, at - 1).otherwise(F.size(x))

    longer = F.greatest(F.size(a), F.size(b))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (shared(F.col(a), F.col(b)) + shared(F.reverse(a), F.reverse(b)) >= longer - 1)


def near_duplicate_lines(df: DataFrame, text: str = "text", doc_id: str = "doc_id", least_words: int = 2) -> DataFrame:
    """(doc_id, line_no, first_doc_id, first_line_no, edits) for each line that an earlier one makes superfluous.

    Earlier means a smaller document id, then a smaller line number.  ``edits`` is 0 for an equal line (spacing aside)
    and 1 for a near one.  Lines under ``least_words`` are reported if they equal an earlier one, and are never near
    another; by default that holds for single words, of which an edit leaves nothing.  Lines without a word don't count,
    nor do null texts; repeated rows of a document count once, and other columns don't matter.  Document ids are whole
    numbers; lines of documents without one are left out, since the result couldn't name them.
    """
    spark = df.sparkSession
    texts = read_lines(df.where(F.col(doc_id).isNotNull()), text, doc_id, least_words)
    halves = [f"h{i}" for i in range(4)]
    lines = write_table(texts.select("place", "whole", *halves), output_dir(spark, "line_marks"))
    firsts = write_table(lines.groupBy("whole").agg(F.min("place").alias("first"), F.max("place").alias("last"), *[F.first(h).alias(h) for h in halves]),
                         output_dir(spark, "line_firsts"))
    keys = firsts.where("h0 is not null").select("whole", "first", F.explode(F.array(*halves)).alias("half"))
    shared = keys.groupBy("half").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a < b").select("half")
    live = write_table(keys.join(shared, "half", "left_semi").select("whole", F.col("first").alias("place")).distinct(), output_dir(spark, "line_candidates"))

    # Running sums of word hashes, from both ends, give the hash of a line without any one of its words.
    # An inner join: Spark would move a semi join ahead of the bitmaps, and with it the text of every line.
    one = possibly_in(texts.where(F.col("n") >= least_words), live, "whole").join(live, ["whole", "place"]).dropDuplicates(["whole"])
    one = write_table(one.select("whole", F.col("place").alias("first"), "said"), output_dir(spark, "line_words"))
    word = one.select("whole", "first", F.size("said").alias("n"), F.posexplode("said").alias("at", "word"))
    mask = F.lit((1 << 40) - 1)
    placed = lambda at, seed: F.xxhash64("word", at, F.lit(seed)).bitwiseAND(mask)
    up_to = Window.partitionBy("whole").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("whole").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy("whole")
    hashes = [F.coalesce(F.sum(placed(F.col("at"), s)).over(up_to), F.lit(0)) + F.sum(placed(F.col("at") - 1, s)).over(every)
              - F.sum(placed(F.col("at") - 1, s)).over(after) for s in (1, 2)]
    less = word.select("whole", "first", "at", F.xxhash64(F.col("n") - 1, *hashes).alias("key"))
    full = word.groupBy("whole", "first", "n").agg(*[F.sum(placed(F.col("at"), s)).alias(f"s{s}") for s in (1, 2)]).select(
        "whole", "first", F.lit(-1).alias("at"), F.xxhash64("n", "s1", "s2").alias("key"))
    variants = write_table(less.unionByName(full), output_dir(spark, "line_variants"))

    earliest = lambda rows, *by: rows.groupBy(*by).agg(F.min("first").alias("near"))
    exchanged = variants.where("at >= 0").join(earliest(variants.where("at >= 0"), "key", "at"), ["key", "at"])
    longer = variants.where("at < 0").join(earliest(variants.where("at >= 0"), "key"), "key")
    shorter = variants.where("at >= 0").join(earliest(variants.where("at < 0"), "key"), "key")
    near = exchanged.select("whole", "first", "near").unionByName(longer.select("whole", "first", "near")).unionByName(
        shorter.select("whole", "first", "near")).where("near < first").groupBy("whole").agg(F.min("near").alias("near"))
    both = near.join(one.select("whole", "said"), "whole").join(one.select(F.col("first").alias("near"), F.col("said").alias("earlier")), "near")
    near = both.where(within_one_word("said", "earlier")).select("whole", "near")

    repeated = lines.select("place", "whole").join(firsts.where("first < last").select("whole", "first"), "whole").where(
        "first < place").select("place", F.col("first").alias("by"), F.lit(None).cast("decimal(38,0)").alias("near"))
    close = lines.select("place", "whole").join(near, "whole").select("place", F.lit(None).cast("decimal(38,0)").alias("by"), "near")
    best = repeated.unionByName(close).groupBy("place").agg(F.min("by").alias("by"), F.min("near").alias("near")).select(
        "place", F.least("by", "near").alias("first"), F.coalesce(F.col("near") < F.coalesce("by", F.col("near") + 1), F.lit(False)).cast("int").alias("edits"))
    (doc, line), (first_doc, first_line) = line_at("place"), line_at("first")
    return best.select(doc.alias("doc_id"), line.alias("line_no"), first_doc.alias("first_doc_id"), first_line.alias("first_line_no"), "edits")
