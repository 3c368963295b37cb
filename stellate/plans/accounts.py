"""Opening accounts, and their monthly statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.operators.identity import assign_dense_keys
from stellate.operators.inserts import check_requests, insert_rows
from stellate.plans.bank import WELCOME_AMOUNT, WELCOME_IBAN, _total, postings
from stellate.plans.common import DEFAULT_NOW, ts_lit
from stellate.sources.storage import output_dir, write_table
from stellate.sources.tables import DECLARED, read_tables

# Card numbers and IBANs of accounts opened here begin with these and go on with a running number.
PAN_PREFIX, IBAN_PREFIX = "9", "BG00OPEN"
PAN_DIGITS, IBAN_DIGITS = 18, 14
YEARS_VALID = 5


def numbered_after(requests: DataFrame, by: str, existing: DataFrame, column: str, prefix: str, digits: int) -> DataFrame:
    """``requests`` with a new value of ``column``: the prefix and a number beyond all that stand behind it so far.

    The number is the one in ``by`` (from 1), counted on from the greatest existing one.
    """
    taken = F.regexp_extract(F.rtrim(column), f"^{prefix}([0-9]{{{digits}}})$", 1)
    last = existing.select(F.max(F.when(taken != "", taken.cast("long")))).first()[0] or 0
    return requests.withColumn(column, F.concat(F.lit(prefix), F.lpad((F.col(by) + last).cast("string"), digits, "0")))


def open_accounts(spark: SparkSession, root: str, now: str = DEFAULT_NOW, welcome_iban: str = WELCOME_IBAN, bank_id: int = 1,
                  account_type_id: int = 1, currency_id: int = 10, out: str | None = None) -> DataFrame:
    """A first account with a card and a welcome transaction for every active holder who has none, in any state.

    All requests are built and checked against the declared tables before anything is appended; omitted columns get their
    defaults.  Returns one row per opened account.  A rerun with the same ``out`` opens nothing twice.
    """
    target = output_dir(spark, "open_accounts", out)
    t = read_tables(spark, root, ["holders", "accounts", "cards", "transactions"])
    active = t["holders"].where("state = 1").select("client_id").distinct()
    wanting = assign_dense_keys(active.join(t["accounts"].select("client_id"), "client_id", "left_anti"), ["client_id"], "_n")
    wanting = numbered_after(wanting, "_n", t["cards"], "pan", PAN_PREFIX, PAN_DIGITS)
    wanting = write_table(numbered_after(wanting, "_n", t["accounts"], "iban", IBAN_PREFIX, IBAN_DIGITS), f"{target}/_wanting")

    places = {"bank_id": F.lit(bank_id).cast("long"), "account_type_id": F.lit(account_type_id).cast("long"), "currency_id": F.lit(currency_id).cast("long")}
    first_amount = {"receiver_iban": F.lit(welcome_iban), "amount": F.lit(WELCOME_AMOUNT).cast("decimal(19,4)")}
    for name, rows in (("accounts", wanting.withColumns(places)), ("transactions", wanting.withColumns(first_amount))):
        broken = check_requests(rows, DECLARED[name], t, f"{target}/_checked_ahead/{name}").where("violation IS NOT NULL").first()
        if broken:
            raise ValueError(f"{name}: {broken.violation} for client {broken.client_id}; nothing was opened")

    requests = wanting.select("client_id", "pan", F.lpad((F.col("_n") % 1000).cast("string"), 3, "0").alias("cvv"),
                              (ts_lit(now) + F.expr(f"INTERVAL {YEARS_VALID} YEARS")).alias("validation_date"))
    cards = insert_rows(requests, "client_id", DECLARED["cards"], t, target, ts_lit(now)).where("violation IS NULL")
    # The account may only refer to the card just made.
    made = {**t, "cards": cards}
    requests = wanting.select("client_id", "iban").join(cards.select("client_id", "card_id"), "client_id").withColumns(places)
    accounts = insert_rows(requests, "client_id", DECLARED["accounts"], made, target, ts_lit(now)).where("violation IS NULL")
    requests = accounts.select("client_id", "account_id", "currency_id").withColumns(first_amount)
    welcome = insert_rows(requests, "client_id", DECLARED["transactions"], {**made, "accounts": accounts}, target, ts_lit(now)).where("violation IS NULL")
    return cards.select("client_id", "card_id", "pan", F.col("state").alias("card_state")).join(
        accounts.select("client_id", "account_id", "iban", "balance", F.col("state").alias("account_state")), "client_id").join(
        welcome.select("client_id", "transaction_id"), "client_id")


def monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """Each account's opening balance, debits, credits and closing balance in every month with a posting.

    The first opening balance is the stored one.  Postings are summed per month before the running balance, so a busy
    account is one row a month there.
    """
    sides = postings(spark, root).where("value IS NOT NULL")
    months = sides.groupBy("account_id", F.trunc("day", "month").alias("month")).agg(_total("debit").alias("debits"), _total("credit").alias("credits"))
    stored = read_tables(spark, root, ["accounts"])["accounts"].select("account_id", "balance")
    so_far = F.sum(F.col("credits") - F.col("debits")).over(Window.partitionBy("account_id").orderBy("month"))
    closing = (F.col("balance") + F.col("_moved")).cast("decimal(31,4)")
    opening = (closing - F.col("credits") + F.col("debits")).cast("decimal(31,4)")
    return months.withColumn("_moved", so_far).join(stored, "account_id").select(
        "account_id", "month", opening.alias("opening_balance"), "debits", "credits", closing.alias("closing_balance"))
