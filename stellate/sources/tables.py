"""Declarations of the raw forum and bank exports.

Every job reads its inputs through :func:`read_raw`, which applies the declared
schema instead of inferring one, so a drifted export fails at the scan rather
than deep inside a join.  Parquet pushes column pruning and filters down into
the scan, so reading a wide table for two columns costs two columns.

The same declarations say what inserts fill in, what validation tests and how
deletes spread; nothing enforces them in the exports themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stellate.operators.declared import CASCADE, CLEAR, NOW, Field, Reference, Table

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
SH, D, TS = T.ShortType(), T.DoubleType(), T.TimestampNTZType()
MONEY = T.DecimalType(19, 4)
# The only values a vote can have.
VOTE = "value IN (1, -1)"


def _to(column: str, parent: str, on_delete: str | None = None, key: str | None = None) -> Reference:
    return Reference((column,), parent, (key or column,), *([on_delete] if on_delete else []))


DECLARED: dict[str, Table] = {t.name: t for t in (
    # forum
    Table("members", "Accounts of the forum", ("member_id",), (
        Field("member_id", L), Field("username", S, length=50, unique="folded"), Field("email", S, length=100), Field("password_hash", S),
        Field("created_at", TS, NOW), Field("status", S, "'active'", length=20), Field("karma", I, "0"))),
    Table("communities", "Communities that members subscribe to and post in", ("community_id",), (
        Field("community_id", L), Field("name", S, length=50, unique="folded"), Field("description", S, length=255), Field("created_at", TS, NOW),
        Field("is_private", B, "false"), Field("subscribers_count", I, "0"))),
    Table("flairs", "Labels that a community offers for its posts", ("flair_id",), (
        Field("flair_id", L), Field("community_id", L), Field("text", S, length=50), Field("color", S, length=20)),
        (_to("community_id", "communities"),)),
    Table("posts", "Posts", ("post_id",), (
        Field("post_id", L), Field("member_id", L, comment="author"), Field("community_id", L), Field("flair_id", L), Field("title", S, length=255),
        Field("content", S), Field("type", S, length=20), Field("created_at", TS, NOW), Field("score", I, "0", comment="sum of the current votes once refreshed")),
        (_to("member_id", "members"), _to("community_id", "communities", CASCADE), _to("flair_id", "flairs", CLEAR))),
    Table("comments", "Comments, numbered within their post", ("post_id", "seq"), (
        Field("post_id", L), Field("seq", I), Field("member_id", L, comment="author"), Field("content", S), Field("created_at", TS, NOW),
        Field("score", I, "0"), Field("depth", I, "0")),
        (_to("post_id", "posts", CASCADE), _to("member_id", "members")), checked_key=True),
    Table("votes", "Requests to vote on a post, or on a comment if seq is given", ("vote_id",), (
        Field("vote_id", L), Field("member_id", L), Field("post_id", L), Field("seq", I), Field("value", SH, check=VOTE),
        Field("voted_at", TS, NOW), Field("received_at", TS, NOW)),
        (_to("member_id", "members", CASCADE), _to("post_id", "posts", CASCADE), Reference(("post_id", "seq"), "comments", ("post_id", "seq"), CASCADE))),
    Table("subscriptions", "Communities that members follow", ("member_id", "community_id"), (
        Field("member_id", L), Field("community_id", L), Field("since", TS, NOW)),
        (_to("member_id", "members", CASCADE), _to("community_id", "communities", CASCADE))),
    Table("removals", "Requests to delete a community, or a flair if it is given", ("removal_id",), (
        Field("removal_id", L), Field("community_id", L), Field("flair_id", L), Field("requested_at", TS, NOW))),
    # bank
    Table("currencies", "Currencies", ("currency_id",), (
        Field("currency_id", L), Field("code", S, length=3, unique="folded"), Field("name", S), Field("cbdc", B, "false", comment="digital money of a central bank")),
        padded=True),
    Table("exchange_rates", "Daily quotes against the home currency; the key names a row but may repeat", ("currency_id", "exchange_date"), (
        Field("currency_id", L), Field("exchange_date", S), Field("buy", D, "1"), Field("sell", D, "1")),
        (_to("currency_id", "currencies"),), padded=True),
    Table("holders", "Clients of the bank", ("client_id",), (
        Field("client_id", L), Field("user_id", L), Field("first_name", S, length=150), Field("last_name", S, length=150),
        Field("national_id", S, length=15, unique="exact"), Field("state", SH, "1")), padded=True),
    Table("cards", "Bank cards", ("card_id",), (
        Field("card_id", L), Field("pan", S, length=19), Field("cvv", S, length=3), Field("validation_date", TS), Field("state", SH, "0")), padded=True),
    Table("accounts", "Bank accounts", ("account_id",), (
        Field("account_id", L), Field("iban", S, length=34), Field("balance", MONEY, "0"), Field("bank_id", L), Field("client_id", L),
        Field("account_type_id", L), Field("currency_id", L), Field("card_id", L), Field("state", SH, "1")),
        (_to("client_id", "holders"), _to("currency_id", "currencies"), _to("card_id", "cards")), padded=True),
    Table("transactions", "Transfers from an account", ("transaction_id",), (
        Field("transaction_id", L), Field("account_id", L, comment="sender"), Field("receiver_iban", S, length=34), Field("amount", MONEY, required=True),
        Field("currency_id", L), Field("created_on", TS, NOW), Field("state", SH, "1")),
        (_to("account_id", "accounts"), _to("currency_id", "currencies")), padded=True),
    # reference geography, used as stand-in input for the indicator job
    Table("nation", "Nations", ("n_nationkey",), (Field("n_nationkey", I), Field("n_name", S), Field("n_regionkey", I))),
)}

RAW_SCHEMAS: dict[str, T.StructType] = {name: table.schema() for name, table in DECLARED.items()}

FORUM_TABLES = ("members", "communities", "flairs", "posts", "comments", "votes")
BANK_TABLES = ("currencies", "exchange_rates", "holders", "cards", "accounts", "transactions")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw export from ``root`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_raw(spark, root, name) for name in names}
