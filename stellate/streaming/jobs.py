"""Streaming jobs over the vote-request log, the transaction log and new accounts.

The vote jobs keep the current vote per key as state, in buckets by what is voted on: each micro-batch validates its
requests against the static tables, picks the latest request per key inside the batch, and merges it into the buckets it
touches (the greater (voted_at, vote_id) wins, whatever the arrival order).  Scores and facts are bucketed alike and
renewed for the same buckets in the same batch, so they can be read while the stream runs.  See
:mod:`stellate.streaming.buckets` for how a replayed batch is harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.operators.changes import upsert
from stellate.operators.identity import assign_dense_keys
from stellate.plans.bank import WELCOME_AMOUNT, WELCOME_IBAN, _currencies, _rates, statement_bgn_from
from stellate.plans.votes import (
    COMMENT_KEY,
    ORDER,
    POST_KEY,
    comment_keys,
    comment_requests,
    current_comment_votes,
    current_post_votes,
    post_requests,
    score_sums,
    valid_value,
)
from stellate.plans.warehouse import FACT_BUILDERS, extended_dimension
from stellate.sources.storage import output_dir
from stellate.sources.tables import RAW_SCHEMAS, read_raw, read_tables
from stellate.streaming.buckets import BucketTable
from stellate.streaming.versions import batch_folders, committed_versions, version_path, write_version


def stream_source(root: str, name: str) -> str:
    """Stream path of an exported table: a glob matching the table's file or folder."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, root: str, name: str, source: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source or stream_source(root, name))


def run_batches(stream: DataFrame, process, checkpoint: str) -> None:
    """Run ``process(batch_df, batch_id)`` over everything available now, then stop."""
    query = (
        stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- vote scores

def merge_votes(batch: DataFrame, batch_id: int, state: BucketTable, keys: list[str]) -> DataFrame | None:
    """Merge a batch's current votes into ``state``; returns all current votes of the buckets it touched, None without any."""
    batch.persist()
    touched = state.touched(batch)
    if touched:
        state.write(upsert(state.read(touched, before=batch_id), batch, keys, ORDER), batch_id)
    batch.unpersist()
    return state.read(touched) if touched else None


def _score_stream(spark, root, out, job, source, max_files, keys, current_fn, static):
    target = output_dir(spark, job, out)
    target_cols = keys[1:]
    votes = BucketTable(spark, f"{target}/current_votes", current_fn(read_raw(spark, root, "votes"), static).schema, target_cols)
    scores = BucketTable(spark, f"{target}/scores", "post_id bigint, score int" if len(target_cols) == 1 else "post_id bigint, seq int, score int", target_cols)

    def process(batch: DataFrame, batch_id: int) -> None:
        current = merge_votes(current_fn(batch, static), batch_id, votes, keys)
        if current is not None:
            scores.write(score_sums(current, target_cols).withColumnRenamed("_sum", "score"), batch_id)

    run_batches(read_stream(spark, root, "votes", source, max_files), process, f"{target}/_checkpoint")
    return scores.read()


def stream_post_scores(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Post scores maintained from the vote-request stream; equals the touched rows of the batch refresh."""
    static = read_tables(spark, root, ["members", "posts"])
    return _score_stream(
        spark, root, out, "stream_post_scores", source, max_files_per_trigger, POST_KEY,
        lambda b, s: current_post_votes(post_requests(b), s["members"], s["posts"]), static,
    )


def stream_comment_scores(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Comment scores maintained from the vote-request stream."""
    static = read_tables(spark, root, ["members", "comments"])
    return _score_stream(
        spark, root, out, "stream_comment_scores", source, max_files_per_trigger, COMMENT_KEY,
        lambda b, s: current_comment_votes(comment_requests(b), s["members"], s["comments"]), static,
    )


# ---------------------------------------------------------------- facts

def _fact_stream(spark, root, out, fact, source, max_files, keys, current_fn):
    """Merge the arriving votes into the current ones by key, and write the facts of the touched buckets with each batch.

    Dimensions are read at the start of a run.  Rows that an earlier run knew keep their surrogate keys, so that the facts
    of untouched buckets stay right.
    """
    target = output_dir(spark, f"stream_{fact}", out)
    t = read_tables(spark, root, ["members", "communities", "flairs", "posts", "comments", "votes"])
    rows, needed = FACT_BUILDERS[fact]
    dims = {}
    for name in needed:
        path = f"{target}/dims/{name}"
        runs = committed_versions(spark, path)
        known = spark.read.parquet(version_path(path, runs[-1])) if runs else None
        dims[name] = write_version(extended_dimension(name, t, known), path, runs[-1] + 1 if runs else 0)
    target_cols = keys[1:]
    votes = BucketTable(spark, f"{target}/current_votes", current_fn(t["votes"], t).schema, target_cols)
    columns = rows(t, dims).schema
    facts = BucketTable(spark, f"{target}/{fact}", rows(t, dims, tuple(target_cols)).schema, target_cols)

    def process(batch: DataFrame, batch_id: int) -> None:
        current = merge_votes(current_fn(batch, t), batch_id, votes, keys)
        if current is not None:
            seq = {} if "seq" in keys else {"seq": F.lit(None).cast("int")}
            facts.write(rows({"votes": current.withColumns(seq) if seq else current}, dims, tuple(target_cols)), batch_id)

    run_batches(read_stream(spark, root, "votes", source, max_files), process, f"{target}/_checkpoint")
    return facts.read().select(*columns.fieldNames())


def stream_fact_post_vote(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """fact_post_vote kept current from the vote-request stream; a re-vote replaces the row and can move it to another day."""
    return _fact_stream(spark, root, out, "fact_post_vote", source, max_files_per_trigger, POST_KEY,
                        lambda b, t: current_post_votes(post_requests(b), t["members"], t["posts"]))


def stream_comment_fact_vote(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """fact_comment_vote kept current from the vote-request stream, as :func:`stream_fact_post_vote` does for posts."""
    return _fact_stream(spark, root, out, "fact_comment_vote", source, max_files_per_trigger, COMMENT_KEY,
                        lambda b, t: current_comment_votes(comment_requests(b), t["members"], t["comments"]))


# ---------------------------------------------------------------- request ingestion

def stream_request_reasons(batch: DataFrame, members: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Requests tagged with the first reason they are invalid (NULL when valid)."""
    m = members.select("member_id").distinct().withColumn("_m", F.lit(True))
    p = posts.select("post_id").distinct().withColumn("_p", F.lit(True))
    c = comment_keys(comments).withColumn("_c", F.lit(True))
    tagged = batch.join(m, "member_id", "left").join(p, "post_id", "left").join(c, ["post_id", "seq"], "left")
    reason = (
        F.when(~F.coalesce(valid_value(), F.lit(False)), F.lit("invalid_value"))
        .when(F.col("_m").isNull(), F.lit("unknown_member"))
        .when(F.col("_p").isNull(), F.lit("unknown_post"))
        .when(F.col("seq").isNotNull() & F.col("_c").isNull(), F.lit("unknown_comment"))
    )
    return tagged.withColumn("reason", reason).drop("_m", "_p", "_c")


def ingest_vote_stream(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the vote-request feed into a request table holding each valid request once.

    Repeated deliveries are dropped by vote_id with Spark's streaming
    de-duplication (its state is checkpointed with the query); invalid
    requests go to a quarantine table with a reason.  Each batch writes its
    own folder, so a replay rewrites it identically.
    """
    target = output_dir(spark, "ingest_vote_stream", out)
    static = read_tables(spark, root, ["members", "posts", "comments"])
    columns = list(RAW_SCHEMAS["votes"].fieldNames())

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = stream_request_reasons(batch, static["members"], static["posts"], static["comments"])
        tagged = tagged.select(*columns, "reason")
        tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            f"{target}/requests/batch={batch_id}")
        tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{target}/quarantine/batch={batch_id}")

    stream = read_stream(spark, root, "votes", source, max_files_per_trigger).dropDuplicates(["vote_id"])
    run_batches(stream, process, f"{target}/_checkpoint")
    folders = batch_folders(spark, f"{target}/requests")
    if not folders:
        return spark.createDataFrame([], RAW_SCHEMAS["votes"])
    return spark.read.schema(RAW_SCHEMAS["votes"]).parquet(*folders)


# ---------------------------------------------------------------- bank streams

def stream_statement_bgn(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """BGN statement rows of active accounts, appended as the transactions arrive.

    Accounts, currencies and rates are static; the Parquet file sink and the
    checkpoint make the appends exactly once across restarts.
    """
    target = output_dir(spark, "stream_statement_bgn", out)
    stream = read_stream(spark, root, "transactions", source, max_files_per_trigger)
    rows = statement_bgn_from(stream, read_raw(spark, root, "accounts"), _currencies(spark, root), _rates(spark, root))
    query = (
        rows.writeStream.format("parquet").option("path", f"{target}/statement")
        .option("checkpointLocation", f"{target}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{target}/statement")


WELCOME_SCHEMA = ("transaction_id bigint, account_id bigint, receiver_iban string, amount decimal(19,4), "
                  "currency_id bigint, created_on timestamp_ntz, state smallint")


def stream_welcome_transactions(spark: SparkSession, root: str, welcome_iban: str = WELCOME_IBAN,
                                out: str | None = None, source: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Welcome transactions for a stream of new accounts, exactly once across restarts.

    Batch ``b`` numbers its accounts after the greatest id among the existing
    transactions and the welcomes of committed batches before ``b``, skips
    accounts already welcomed, and writes its own folder; a replay rewrites
    the same rows.  ``created_on`` is the batch's processing time.
    """
    target = output_dir(spark, "stream_welcome_transactions", out)
    known = _currencies(spark, root).select("currency_id")
    existing_max = read_raw(spark, root, "transactions").agg(F.max("transaction_id")).first()[0] or 0
    path = f"{target}/transactions_appended"

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = batch_folders(spark, path, before=batch_id)
        accepted = batch.select("account_id", "currency_id").join(known, "currency_id", "left_semi")
        base = existing_max
        if earlier:
            done = spark.read.schema(WELCOME_SCHEMA).parquet(*earlier)
            accepted = accepted.join(done.select("account_id"), "account_id", "left_anti")
            base = max(base, done.agg(F.max("transaction_id")).first()[0] or 0)
        accepted = accepted.dropDuplicates(["account_id"])
        numbered = assign_dense_keys(accepted, ["account_id"], "transaction_id", start=base + 1)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        numbered.select(
            "transaction_id", "account_id", F.lit(welcome_iban).alias("receiver_iban"),
            F.lit(WELCOME_AMOUNT).cast("decimal(19,4)").alias("amount"), "currency_id",
            F.lit(now).cast("timestamp_ntz").alias("created_on"), F.lit(1).cast("smallint").alias("state"),
        ).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    run_batches(read_stream(spark, root, "accounts", source, max_files_per_trigger), process, f"{target}/_checkpoint")
    folders = batch_folders(spark, path)
    if not folders:
        return spark.createDataFrame([], WELCOME_SCHEMA)
    return spark.read.schema(WELCOME_SCHEMA).parquet(*folders)
