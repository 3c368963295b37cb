"""The card view and the currency conversion for any SQL statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellate.operators.rates import rates_by_code
from stellate.plans.bank import HOME_CURRENCY, _currencies, _rates, active_cards

# An amount in the home currency at the rate of a day, by currency code; without a rate 0, and NULL for NULL.  Spark plans
# the lookup as a join with the quotes.
CONVERT = f"""
CREATE OR REPLACE TEMPORARY FUNCTION convert_amount(amount DECIMAL(19,4), currency STRING, day DATE, side STRING)
RETURNS DECIMAL(19,4)
RETURN CASE WHEN amount IS NULL OR lower(rtrim(currency)) = '{HOME_CURRENCY}' THEN amount
  ELSE coalesce(CAST(round(CAST(amount AS DOUBLE) * (
    SELECT max(q.rate) FROM currency_quotes q
    WHERE q.code = lower(rtrim(currency)) AND q.rate_date = day AND q.side = convert_amount.side), 4) AS DECIMAL(19,4)), 0) END
"""

EXPOSURE = """
SELECT currency_code, account_type_id, count(*) AS accounts, CAST(sum(balance) AS DECIMAL(29,4)) AS balance,
       CAST(sum(convert_amount(balance, currency_code, CAST(:day AS DATE), 'sell')) AS DECIMAL(29,4)) AS balance_bgn
FROM active_cards
WHERE validation_date < CAST(CAST(:day AS DATE) AS TIMESTAMP_NTZ)
GROUP BY currency_code, account_type_id
"""


def create_bank_views(spark: SparkSession, root: str) -> None:
    """Give the session's SQL the views active_cards and currency_quotes and the function convert_amount."""
    active_cards(spark, root).createOrReplaceTempView("active_cards")
    quotes = rates_by_code(_rates(spark, root), _currencies(spark, root))
    quotes.selectExpr("code", "rate_date", "stack(2, 'sell', sell, 'buy', buy) AS (side, rate)").createOrReplaceTempView("currency_quotes")
    spark.sql(CONVERT)


def expired_card_exposure(spark: SparkSession, root: str, day: str = "2025-06-02") -> DataFrame:
    """Accounts and balances behind active cards whose validity ended before ``day``, by currency and account type."""
    create_bank_views(spark, root)
    return spark.sql(EXPOSURE, args={"day": day})
