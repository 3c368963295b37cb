"""From raw documents to a training mix in shards: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.columns import word_count
from stellate.llm.decontamination import find_contaminated
from stellate.llm.mixing import emit_copies, mix_sources
from stellate.llm.quality_neighbours import SAMPLE, fit_neighbours, score_quality
from stellate.llm.sharding import shard_documents
from stellate.llm.similarity_join import similar_documents
from stellate.llm.toxicity import sample_labelled
from stellate.sources.storage import output_dir, write_table
from stellate.sources.tables import table_path


def name_of(doc_id: str, text: str) -> Column:
    """The id, or a number beyond all usual ids made of the text: equal texts without an id share it, and their fate."""
    by_text = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 2) + F.lit(1 << 62)
    return F.coalesce(F.col(doc_id).cast("long"), by_text)


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose labelled neighbours speak for them: those with a quality score of 0.3 or more."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = fit_neighbours(sample_labelled(docs.select("doc_id", "text"), labels, "quality", SAMPLE))
    return score_quality(docs, model, score="_quality").where("_quality >= 0.3").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, one with an id if there is any."""
    named = docs.select(F.struct(*docs.columns).alias("row"), name_of("doc_id", "text").alias("name"), "text")
    first = similar_documents(named, doc_id="name").where("doc_id = component_id").select(F.col("doc_id").alias("name"))
    # The text is in the row; a digest tells copies apart, so that the join moves each text once.
    rows = named.select("row", "name", F.sha2("text", 256).alias("digest"))
    return rows.join(first, "name", "left_semi").dropDuplicates(["name", "digest"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, whole or in pieces."""
    named = docs.select(F.struct(*docs.columns).alias("row"), name_of("doc_id", "text").alias("name"), "text")
    leaks = find_contaminated(named, spark.read.parquet(table_path(sf_dir, "benchmark")), doc_id="name")
    return named.join(leaks.select(F.col("doc_id").alias("name")), "name", "left_anti").select("row.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources repeated or thinned to weights of 3, 1 and 2 in turn, half as many words again in all."""
    # The rows travel as one column, so that none of theirs is taken for one of the mix.
    rows = docs.select("doc_id", "source", word_count("text").alias("words"), F.struct(*docs.columns).alias("row"))
    return emit_copies(mix_sources(rows, "words", [3, 1, 2])).select("row.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard of 24, nearly equal in bytes, and their place in it."""
    return shard_documents(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_by_source),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir(spark, "corpus"))
    return docs
