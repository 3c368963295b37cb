"""The text operators with production settings, over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm import quality_neighbours, toxicity
from stellate.llm.columns import word_count
from stellate.llm.decontamination import find_contaminated
from stellate.llm.language_model import score_texts
from stellate.llm.line_dedup import near_duplicate_lines
from stellate.llm.mixing import mix_sources
from stellate.llm.packing import ids_crc32, pack_documents
from stellate.llm.quality_neighbours import fit_neighbours, score_quality
from stellate.llm.sharding import shard_documents
from stellate.llm.similarity_join import similar_documents
from stellate.llm.toxicity import fit_toxicity, sample_labelled, score_toxicity
from stellate.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def shards_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    docs = table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "text")
    return shard_documents(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))


def mix_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix with source weights 3, 1, 2 in turn, half as large again as the table."""
    docs = table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mix_sources(docs, "size", [3, 1, 2]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def learned_rows(labels: DataFrame, parts: int, held_out: int) -> DataFrame:
    """Labels outside the held-out part: the remainder of the CRC-32 of the id as text."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % parts != held_out)


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of the ids."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    chosen = sample_labelled(docs, learned_rows(table(spark, root, "labels"), 5, 0), "quality", quality_neighbours.SAMPLE)
    scored = score_quality(docs, fit_neighbours(chosen))
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of two thirds of the ids."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    chosen = sample_labelled(docs, learned_rows(table(spark, root, "labels"), 3, 1), "toxic", toxicity.SAMPLE)
    scored = score_toxicity(docs, fit_toxicity(chosen))
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or in pieces, with the covered share of the item."""
    return find_contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeated_lines_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one up to one word, with the line it repeats."""
    return near_duplicate_lines(table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document under a model of nine tenths of them."""
    tenth = F.crc32(F.col("doc_id").cast("string")) % 10
    docs = table(spark, root, "documents")
    scored = score_texts(docs, tenth != 0)
    return scored.select("doc_id", (tenth == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_groups_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_documents(table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens.

    ``tokenizers`` is the folder of the vocabularies, by default the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        packed = pack_documents(table(spark, root, "documents"), ranks.read())
    return packed.select("doc_id", "start", "length", ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
