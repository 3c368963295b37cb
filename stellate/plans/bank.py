"""Bank jobs: conversion, statements, the card view, guarded card deletes, welcome
transactions, name lookups, transfer posting and branch totals.

Large tables (accounts, transactions, holders, cards) are always joined with
shuffles chosen by Catalyst and adaptive execution; only the currency and rate
tables, whose size is fixed by the number of currencies and days, are
joined as Spark sees fit by their size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions.columns import money, norm_key, upper_rtrim
from stellate.operators.changes import update_from, update_where
from stellate.operators.inserts import append_numbered, insert_rows
from stellate.operators.rates import clean_rates, convert_by_code, converted, lookup_rates, rates_by_code
from stellate.plans.common import DEFAULT_NOW, run_concurrently, ts_lit
from stellate.sources.storage import output_dir, write_table
from stellate.sources.tables import DECLARED, read_raw

# Receiving IBAN of the welcome transaction that every new account gets.
WELCOME_IBAN = "BG00WELC00000000000001"
# Amount of the welcome transaction, in the account's own currency.
WELCOME_AMOUNT = "5.00"
# Comparison form of the code of the home currency, in which statements are kept.
HOME_CURRENCY = "bgn"


def _currencies(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "currencies").select("currency_id", "code")


def _rates(spark: SparkSession, root: str) -> DataFrame:
    return clean_rates(read_raw(spark, root, "exchange_rates"))


def convert_amount(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction amount in BGN at its own day's rate, on the sell and the buy side.

    No rate (BGN itself, unknown currencies, missing days) gives 0.0000; a NULL
    amount with a rate gives NULL.
    """
    tx = read_raw(spark, root, "transactions").select("transaction_id", "currency_id", "amount", "created_on")
    tx = tx.withColumn("rate_date", F.to_date("created_on"))
    looked = lookup_rates(tx, _rates(spark, root), "currency_id", F.col("rate_date"))
    return looked.select(
        "transaction_id", "currency_id", "rate_date", "rate_found",
        converted(F.col("amount"), F.col("sell"), F.col("rate_found")).alias("converted_sell"),
        converted(F.col("amount"), F.col("buy"), F.col("rate_found")).alias("converted_buy"),
    )


def _statement_rows(spark: SparkSession, root: str, account_id: int | None) -> DataFrame:
    accounts = read_raw(spark, root, "accounts").where(F.col("state") == 1).select(
        "account_id", F.col("iban").alias("sender_iban")
    )
    tx = read_raw(spark, root, "transactions").select(
        "transaction_id", "account_id", "receiver_iban", "amount", "currency_id", "created_on"
    )
    if account_id is not None:
        accounts = accounts.where(F.col("account_id") == account_id)
        tx = tx.where(F.col("account_id") == account_id)
    return tx.join(accounts, "account_id", "inner")


STATEMENT_COLUMNS = ["transaction_id", "account_id", "sender_iban", "receiver_iban", "amount", "created_on"]


def account_statement(spark: SparkSession, root: str, account_id: int | None = None) -> DataFrame:
    """Transactions of active accounts with sender and receiver IBAN, unconverted.

    All accounts are served at once; ``account_id`` narrows it to one, and the
    filter reaches both Parquet scans.
    """
    return _statement_rows(spark, root, account_id).select(*STATEMENT_COLUMNS)


def statement_bgn_from(tx: DataFrame, accounts: DataFrame, currencies: DataFrame, rates: DataFrame,
                       side: str = "buy") -> DataFrame:
    """BGN statement rows for transactions ``tx`` against the given accounts, currencies and clean rates."""
    if side not in ("buy", "sell"):
        raise ValueError("side must be 'buy' or 'sell'")
    active = accounts.where(F.col("state") == 1).select("account_id", F.col("iban").alias("sender_iban"))
    rows = tx.join(active, "account_id", "inner").join(
        currencies.select("currency_id", "code"), "currency_id", "inner"
    )
    looked = lookup_rates(rows, rates, "currency_id", F.to_date("created_on"))
    amount = F.when(norm_key("code") == HOME_CURRENCY, F.col("amount")).otherwise(
        converted(F.col("amount"), F.col(side), F.col("rate_found"))
    )
    return looked.select(*STATEMENT_COLUMNS[:4], amount.cast("decimal(19,4)").alias("amount"), "created_on")


def account_statement_bgn(spark: SparkSession, root: str, side: str = "buy", account_id: int | None = None) -> DataFrame:
    """Statement of active accounts in BGN: BGN passes through, other currencies convert
    at the transaction day's rate (``side`` 'buy' by default, 'sell' for the market value)."""
    tx = read_raw(spark, root, "transactions")
    accounts = read_raw(spark, root, "accounts")
    if account_id is not None:
        tx = tx.where(F.col("account_id") == account_id)
        accounts = accounts.where(F.col("account_id") == account_id)
    return statement_bgn_from(tx, accounts, _currencies(spark, root), _rates(spark, root), side)


def active_cards(spark: SparkSession, root: str) -> DataFrame:
    """Active cards on active accounts with holder name, balance, currency code and account type.

    Expiry is not tested; a card serving two active accounts gives two rows.
    """
    cards = read_raw(spark, root, "cards").where(F.col("state") == 1).select("card_id", "pan", "validation_date")
    accounts = read_raw(spark, root, "accounts").where(F.col("state") == 1).select(
        "account_id", "card_id", "client_id", "currency_id", "balance", "account_type_id"
    )
    holders = read_raw(spark, root, "holders").select("client_id", "first_name", "last_name")
    rows = (
        accounts.join(cards, "card_id", "inner")
        .join(holders, "client_id", "inner")
        .join(_currencies(spark, root).withColumnRenamed("code", "currency_code"), "currency_id", "inner")
    )
    return rows.select("card_id", "account_id", "first_name", "last_name", "pan", "validation_date",
                       "balance", "currency_code", "account_type_id")


def delete_expired_cards(spark: SparkSession, root: str, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Delete every inactive card in one request, refused as a whole if any is still valid or in use.

    A card is still valid when it expires at or after midnight of ``now``'s day;
    it is referenced when any account (of any state) names it.  When the request
    passes, the remaining cards are written to a new table; when it is refused,
    the blocking cards are written as the refusal report.
    """
    target = output_dir(spark, "delete_expired_cards", out)
    cards = read_raw(spark, root, "cards")
    in_use = read_raw(spark, root, "accounts").select("card_id").distinct().withColumn("_ref", F.lit(True))
    midnight = F.to_date(ts_lit(now)).cast("timestamp_ntz")
    requested = (
        cards.where(F.col("state") == 0).select("card_id", "validation_date")
        .join(in_use, "card_id", "left")
        .select("card_id", (F.col("validation_date") >= midnight).alias("still_valid"),
                F.coalesce(F.col("_ref"), F.lit(False)).alias("referenced"))
    )
    requested = write_table(requested, f"{target}/request")
    blockers = requested.where(F.col("still_valid") | F.col("referenced"))
    refused = not blockers.isEmpty()
    if refused:
        write_table(blockers, f"{target}/refusal")
    else:
        write_table(cards.join(requested.select("card_id"), "card_id", "left_anti"), f"{target}/cards")
    return requested.withColumn("deleted", F.lit(not refused))


def welcome_transactions(spark: SparkSession, root: str, now: str = DEFAULT_NOW, welcome_iban: str = WELCOME_IBAN,
                         out: str | None = None) -> DataFrame:
    """One 5.00 welcome transaction per new account, in the account's currency, to ``welcome_iban``.

    Every accounts row counts as newly inserted.  Accounts with an unknown
    currency are reported and get nothing; balances are untouched.  New
    transaction ids continue after the greatest existing one, numbered in
    account order, and the rows are appended to the transactions table folder;
    an account that has its welcome there already gets no second one.
    """
    target = output_dir(spark, "welcome_transactions", out)
    accounts = read_raw(spark, root, "accounts").select("account_id", "currency_id")
    known = _currencies(spark, root).select("currency_id")
    write_table(accounts.join(known, "currency_id", "left_anti").select("account_id", "currency_id"),
                f"{target}/rejected_accounts")
    accepted = accounts.join(known, "currency_id", "left_semi")
    columns = {
        "receiver_iban": F.lit(welcome_iban), "amount": F.lit(WELCOME_AMOUNT).cast("decimal(19,4)"), "currency_id": F.col("currency_id"),
        "created_on": ts_lit(now), "state": F.lit(1).cast("smallint"),
    }
    return append_numbered(accepted, "account_id", "transaction_id", read_raw(spark, root, "transactions"), columns,
                           f"{target}/transactions_appended")


def insert_transactions(spark: SparkSession, root: str, requests: DataFrame, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Insert ``requests`` (request_id, account_id, receiver_iban, amount, currency_id) into the transactions.

    An amount must be given, the IBAN fit its column, and the account and currency exist; a request that breaks a rule
    is reported with the first one and harms no other.  Returns one row per request: its new id, time and state, or
    the ``violation``.  A rerun with the same ``out`` inserts nothing twice.
    """
    target = output_dir(spark, "insert_transactions", out)
    tables = {name: read_raw(spark, root, name) for name in ("transactions", "accounts", "currencies")}
    rows = insert_rows(requests, "request_id", DECLARED["transactions"], tables, target, ts_lit(now))
    return rows.select("request_id", "transaction_id", "created_on", "state", "violation")


def deactivate_expired_cards(spark: SparkSession, root: str, now: str = DEFAULT_NOW, out: str | None = None) -> DataFrame:
    """Active cards whose validity ended before the day of ``now`` become inactive; the cards table is written."""
    target = output_dir(spark, "deactivate_expired_cards", out)
    midnight = F.to_date(ts_lit(now)).cast("timestamp_ntz")
    expired = (F.col("state") == 1) & (F.col("validation_date") < midnight)
    cards = update_where(read_raw(spark, root, "cards"), expired, {"state": F.lit(0)}, flag="changed")
    write_table(cards.drop("changed"), f"{target}/cards")
    return cards.select("card_id", "state", "changed")


def holder_balances(spark: SparkSession, root: str, day: str = "2025-06-02", side: str = "sell", on_missing: str = "zero") -> DataFrame:
    """Each holder's accounts and their total in BGN on ``day``; ``missing`` counts the accounts without a rate.

    Such an account counts as 0, makes the total NULL, or stops the job, as ``on_missing`` says.
    """
    currencies = _currencies(spark, root)
    accounts = read_raw(spark, root, "accounts").select("client_id", "currency_id", "balance").join(currencies, "currency_id", "left")
    valued = convert_by_code(accounts, "balance", "code", F.lit(day).cast("date"), rates_by_code(_rates(spark, root), currencies),
                             HOME_CURRENCY, side, on_missing)
    totals = valued.groupBy("client_id").agg(F.count(F.lit(1)).alias("accounts"), F.count_if("rate_missing").alias("missing"), F.sum("converted").alias("_sum"))
    counted = read_raw(spark, root, "holders").select("client_id").join(totals, "client_id", "left").fillna(0, ["accounts", "missing"])
    unknown = F.lit(on_missing == "null") & (F.col("missing") > 0)
    return counted.select("client_id", "accounts", "missing", F.when(~unknown, F.coalesce("_sum", F.lit(0))).cast("decimal(29,4)").alias("total_bgn"))


def accounts_by_name(spark: SparkSession, root: str, pairs: DataFrame) -> DataFrame:
    """Accounts of holders matching many (first, last) name pairs at once.

    Names match after lower-casing and removing trailing blanks on both sides
    (leading blanks count).  ``pairs`` is a DataFrame of (first, last); it is
    joined like any other table, so the number of pairs is not limited.
    """
    holders = read_raw(spark, root, "holders")
    keyed_pairs = pairs.select("first", "last", norm_key("first").alias("_f"), norm_key("last").alias("_l"))
    keyed_holders = holders.select("client_id", norm_key("first_name").alias("_f"), norm_key("last_name").alias("_l"))
    accounts = read_raw(spark, root, "accounts").select(
        "account_id", "client_id", "iban", "balance", "currency_id", "account_type_id", "state"
    )
    cur = _currencies(spark, root).withColumnRenamed("code", "currency_code")
    rows = (
        keyed_pairs.join(keyed_holders, ["_f", "_l"], "inner")
        .join(accounts, "client_id", "inner")
        .join(cur, "currency_id", "left")
    )
    return rows.select("first", "last", "client_id", "account_id", "iban", "balance", "currency_code",
                       "account_type_id", "state")


def branch_balances(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and balances per (bank, currency), in total and for active accounts only."""
    acc = read_raw(spark, root, "accounts")
    active = F.col("state") == 1
    return acc.groupBy("bank_id", "currency_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(active, 1)).alias("active_accounts"),
        F.sum("balance").alias("balance_total"),
        F.coalesce(F.sum(F.when(active, F.col("balance"))), F.lit(0).cast("decimal(29,4)")).alias("active_balance"),
    ).select("bank_id", "currency_id", "accounts", "active_accounts",
             F.col("balance_total").cast("decimal(29,4)"), F.col("active_balance").cast("decimal(29,4)"))


def _with_sell(df: DataFrame, rates: DataFrame, currencies: DataFrame, currency: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sell rate of ``currency`` on ``_day``; 1 for the home currency, NULL when missing."""
    home = currencies.where(norm_key("code") == HOME_CURRENCY).select(
        F.col("currency_id").alias("_hc"), F.lit(True).alias("_home")
    )
    looked = lookup_rates(df, rates, currency, F.col("_day"), prefix="_q")
    looked = looked.join(home, F.col(currency) == F.col("_hc"), "left")
    sell = F.when(F.col("_home").isNotNull(), F.lit(1.0)).when(F.col("_qrate_found"), F.col("_qsell"))
    return looked.withColumn(out_col, sell).drop("_qbuy", "_qsell", "_qrate_found", "_hc", "_home")


def postings(spark: SparkSession, root: str) -> DataFrame:
    """Debits and credits of every active transaction with an amount: (account_id, side, day, value) and what they came from.

    A transaction debits its sender and credits the account whose IBAN equals the receiver's (upper case, trailing blanks
    removed), each in the account's currency at ``amount x sell(source) / sell(target)`` of the day.  ``value`` is NULL
    where a rate is missing.
    """
    currencies, rates = _currencies(spark, root), _rates(spark, root)
    tx = (
        read_raw(spark, root, "transactions")
        .where((F.col("state") == 1) & F.col("amount").isNotNull())
        .select("transaction_id", "account_id", "receiver_iban", "amount", "currency_id", F.to_date("created_on").alias("_day"))
    )
    acc = read_raw(spark, root, "accounts").select("account_id", "iban", F.col("currency_id").alias("target_currency"))
    shape = ["account_id", "transaction_id", "currency_id", "target_currency", "_day", "amount"]
    debits = tx.join(acc.drop("iban"), "account_id").select(*shape, F.lit("debit").alias("side"))
    credits = tx.withColumn("_iban", upper_rtrim("receiver_iban")).drop("account_id").join(acc.withColumnRenamed("iban", "_iban"), "_iban").select(
        *shape, F.lit("credit").alias("side"))
    sides = _with_sell(debits.unionByName(credits), rates, currencies, "currency_id", "source_sell")
    sides = _with_sell(sides, rates, currencies, "target_currency", "target_sell")
    # A missing rate is NULL and makes the value NULL.
    value = money(F.col("amount").cast("double") * F.col("source_sell") / F.col("target_sell"))
    return sides.withColumn("value", value).withColumnRenamed("_day", "day")


def _total(side: str) -> Column:
    """The sum of the values of one side, 0 without any."""
    return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("value"))), F.lit(0)).cast("decimal(29,4)")


def post_transfers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Post all transactions to account balances (see :func:`postings`); a side without a rate is skipped, reported and counted.

    The updated accounts are written to a new table.
    """
    target = output_dir(spark, "post_transfers", out)
    sides, accounts = postings(spark, root), read_raw(spark, root, "accounts")
    per_account = sides.groupBy("account_id").agg(_total("debit").alias("debits"), _total("credit").alias("credits"),
                                                  F.count_if(F.col("value").isNull()).alias("skipped"))
    posted = accounts.join(per_account, "account_id", "left").fillna(0, ["debits", "credits", "skipped"]).withColumn(
        "new_balance", (F.col("balance") - F.col("debits") + F.col("credits")).cast("decimal(31,4)"))
    results = ["debits", "credits", "skipped", "new_balance"]

    def write(name: str) -> DataFrame:
        if name == "skipped":
            return write_table(sides.where(F.col("value").isNull()), f"{target}/skipped")
        return write_table(posted.select("account_id", *results), f"{target}/_posted")

    done = run_concurrently(write, ("skipped", "posted"))["posted"]
    write_table(update_from(accounts, done.select("account_id", "new_balance").distinct(), ["account_id"], {"balance": "new_balance"}).select(*accounts.columns),
                f"{target}/accounts")
    return done
