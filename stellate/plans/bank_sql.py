"""Reference SQL (DuckDB dialect) for the bank jobs, over views named like the raw tables.

Each statement states what its job returns in plain set terms, independent of
the Spark plan, and is used by the tests as an oracle.
"""

NOW = "TIMESTAMP '2025-06-01 12:00:00'"

CLEAN_RATES_CTE = r"""
parsed AS (
  SELECT currency_id, exchange_date, buy, sell, CAST(try_strptime(exchange_date, '%d.%m.%Y') AS DATE) AS d
  FROM exchange_rates
), good_rates AS (
  SELECT * FROM parsed
  WHERE regexp_full_match(exchange_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AND d IS NOT NULL
    AND strftime(d, '%d.%m.%Y') = exchange_date
), rates AS (
  SELECT currency_id, d AS rate_date, buy, sell FROM good_rates
  QUALIFY row_number() OVER (PARTITION BY currency_id, d ORDER BY sell DESC, buy DESC) = 1
)"""


def _money(expr: str) -> str:
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(19,4))"


CONVERT_AMOUNT_SQL = f"""
WITH {CLEAN_RATES_CTE}
SELECT t.transaction_id, t.currency_id, CAST(t.created_on AS DATE) AS rate_date, r.currency_id IS NOT NULL AS rate_found,
  CASE WHEN r.currency_id IS NULL THEN CAST(0 AS DECIMAL(19,4)) ELSE {_money('CAST(t.amount AS DOUBLE) * r.sell')} END AS converted_sell,
  CASE WHEN r.currency_id IS NULL THEN CAST(0 AS DECIMAL(19,4)) ELSE {_money('CAST(t.amount AS DOUBLE) * r.buy')} END AS converted_buy
FROM transactions t
LEFT JOIN rates r ON r.currency_id = t.currency_id AND r.rate_date = CAST(t.created_on AS DATE)
"""

ACCOUNT_STATEMENT_SQL = """
SELECT t.transaction_id, t.account_id, a.iban AS sender_iban, t.receiver_iban, t.amount, t.created_on
FROM transactions t JOIN accounts a ON a.account_id = t.account_id
WHERE a.state = 1
"""

ACCOUNT_STATEMENT_BGN_SQL = f"""
WITH {CLEAN_RATES_CTE}
SELECT t.transaction_id, t.account_id, a.iban AS sender_iban, t.receiver_iban,
  CASE WHEN lower(rtrim(c.code)) = 'bgn' THEN t.amount
       WHEN r.currency_id IS NULL THEN CAST(0 AS DECIMAL(19,4))
       ELSE {_money('CAST(t.amount AS DOUBLE) * r.buy')} END AS amount,
  t.created_on
FROM transactions t
JOIN accounts a ON a.account_id = t.account_id
JOIN currencies c ON c.currency_id = t.currency_id
LEFT JOIN rates r ON r.currency_id = t.currency_id AND r.rate_date = CAST(t.created_on AS DATE)
WHERE a.state = 1
"""

ACTIVE_CARDS_SQL = """
SELECT k.card_id, a.account_id, h.first_name, h.last_name, k.pan, k.validation_date, a.balance,
       c.code AS currency_code, a.account_type_id
FROM cards k
JOIN accounts a ON a.card_id = k.card_id
JOIN holders h ON h.client_id = a.client_id
JOIN currencies c ON c.currency_id = a.currency_id
WHERE k.state = 1 AND a.state = 1
"""

BRANCH_BALANCES_SQL = """
SELECT bank_id, currency_id, count(*) AS accounts, count(*) FILTER (WHERE state = 1) AS active_accounts,
       CAST(sum(balance) AS DECIMAL(29,4)) AS balance_total,
       CAST(coalesce(sum(balance) FILTER (WHERE state = 1), 0) AS DECIMAL(29,4)) AS active_balance
FROM accounts GROUP BY bank_id, currency_id
"""

LOAD_EXCHANGE_RATES_SQL = f"""
WITH {CLEAN_RATES_CTE.replace("FROM exchange_rates", "FROM exchange_rates WHERE currency_id IN (SELECT currency_id FROM currencies)")}
SELECT currency_id, rate_date AS exchange_date, buy, sell FROM rates
"""

DELETE_EXPIRED_CARDS_SQL = """
WITH req AS (
  SELECT c.card_id, c.validation_date >= TIMESTAMP '2025-06-01 00:00:00' AS still_valid,
         EXISTS (SELECT 1 FROM accounts a WHERE a.card_id = c.card_id) AS referenced
  FROM cards c WHERE c.state = 0
)
SELECT card_id, still_valid, referenced, NOT (SELECT bool_or(still_valid OR referenced) FROM req) AS deleted FROM req
"""

WELCOME_TRANSACTIONS_SQL = f"""
SELECT (SELECT max(transaction_id) FROM transactions) + row_number() OVER (ORDER BY a.account_id) AS transaction_id,
       a.account_id, 'BG00WELC00000000000001' AS receiver_iban, CAST(5.00 AS DECIMAL(19,4)) AS amount, a.currency_id,
       {NOW} AS created_on, CAST(1 AS SMALLINT) AS state
FROM accounts a WHERE a.currency_id IN (SELECT currency_id FROM currencies)
"""

ACCOUNTS_BY_NAME_SQL = """
WITH pairs AS (SELECT DISTINCT first_name AS first, last_name AS last FROM holders)
SELECT p.first, p.last, h.client_id, a.account_id, a.iban, a.balance, c.code AS currency_code, a.account_type_id, a.state
FROM pairs p
JOIN holders h ON lower(rtrim(h.first_name)) = lower(rtrim(p.first)) AND lower(rtrim(h.last_name)) = lower(rtrim(p.last))
JOIN accounts a ON a.client_id = h.client_id
LEFT JOIN currencies c ON c.currency_id = a.currency_id
"""

POST_TRANSFERS_SQL = f"""
WITH {CLEAN_RATES_CTE},
home AS (SELECT currency_id FROM currencies WHERE lower(rtrim(code)) = 'bgn'),
tx AS (SELECT *, CAST(created_on AS DATE) AS day FROM transactions WHERE state = 1 AND amount IS NOT NULL),
sides AS (
  SELECT a.account_id, 'debit' AS side, t.currency_id AS src, a.currency_id AS tgt, t.day, t.amount
  FROM tx t JOIN accounts a ON a.account_id = t.account_id
  UNION ALL
  SELECT a.account_id, 'credit', t.currency_id, a.currency_id, t.day, t.amount
  FROM tx t JOIN accounts a ON a.iban = upper(rtrim(t.receiver_iban))
), valued AS (
  SELECT s.*,
    CASE WHEN s.src IN (SELECT currency_id FROM home) THEN CAST(1 AS DOUBLE)
         ELSE (SELECT r.sell FROM rates r WHERE r.currency_id = s.src AND r.rate_date = s.day) END AS ss,
    CASE WHEN s.tgt IN (SELECT currency_id FROM home) THEN CAST(1 AS DOUBLE)
         ELSE (SELECT r.sell FROM rates r WHERE r.currency_id = s.tgt AND r.rate_date = s.day) END AS ts
  FROM sides s
), v AS (
  SELECT account_id, side,
    CASE WHEN ss IS NOT NULL AND ts IS NOT NULL THEN {_money('CAST(amount AS DOUBLE) * ss / ts')} END AS value
  FROM valued
)
SELECT a.account_id,
  CAST(coalesce(sum(v.value) FILTER (WHERE v.side = 'debit'), 0) AS DECIMAL(29,4)) AS debits,
  CAST(coalesce(sum(v.value) FILTER (WHERE v.side = 'credit'), 0) AS DECIMAL(29,4)) AS credits,
  count(*) FILTER (WHERE v.side IS NOT NULL AND v.value IS NULL) AS skipped,
  CAST(a.balance - coalesce(sum(v.value) FILTER (WHERE v.side = 'debit'), 0)
       + coalesce(sum(v.value) FILTER (WHERE v.side = 'credit'), 0) AS DECIMAL(31,4)) AS new_balance
FROM accounts a LEFT JOIN v ON v.account_id = a.account_id
GROUP BY a.account_id, a.balance
"""

VALIDATE_BANK_TABLES_SQL = r"""
SELECT DISTINCT * FROM (
  SELECT 'transactions' AS table_name, 'not_null' AS rule, 'amount' AS column_name, CAST(transaction_id AS VARCHAR) AS row_key
  FROM transactions WHERE amount IS NULL
  UNION ALL SELECT 'cards', 'length', 'pan', CAST(card_id AS VARCHAR) FROM cards WHERE length(rtrim(pan)) > 19
  UNION ALL SELECT 'cards', 'length', 'cvv', CAST(card_id AS VARCHAR) FROM cards WHERE length(rtrim(cvv)) > 3
  UNION ALL SELECT 'currencies', 'length', 'code', CAST(currency_id AS VARCHAR) FROM currencies WHERE length(rtrim(code)) > 3
  UNION ALL SELECT 'accounts', 'length', 'iban', CAST(account_id AS VARCHAR) FROM accounts WHERE length(rtrim(iban)) > 34
  UNION ALL SELECT 'transactions', 'length', 'receiver_iban', CAST(transaction_id AS VARCHAR) FROM transactions WHERE length(rtrim(receiver_iban)) > 34
  UNION ALL SELECT 'holders', 'length', 'first_name', CAST(client_id AS VARCHAR) FROM holders WHERE length(rtrim(first_name)) > 150
  UNION ALL SELECT 'holders', 'length', 'last_name', CAST(client_id AS VARCHAR) FROM holders WHERE length(rtrim(last_name)) > 150
  UNION ALL SELECT 'holders', 'length', 'national_id', CAST(client_id AS VARCHAR) FROM holders WHERE length(rtrim(national_id)) > 15
  UNION ALL SELECT 'holders', 'unique', 'national_id', CAST(h.client_id AS VARCHAR) FROM holders h
    WHERE EXISTS (SELECT 1 FROM holders o WHERE o.national_id = h.national_id AND o.client_id <> h.client_id)
  UNION ALL SELECT 'currencies', 'unique', 'code', CAST(c.currency_id AS VARCHAR) FROM currencies c
    WHERE EXISTS (SELECT 1 FROM currencies o WHERE lower(rtrim(o.code)) = lower(rtrim(c.code)) AND o.currency_id <> c.currency_id)
  UNION ALL SELECT 'accounts', 'foreign_key', 'client_id', CAST(account_id AS VARCHAR) FROM accounts WHERE client_id NOT IN (SELECT client_id FROM holders)
  UNION ALL SELECT 'accounts', 'foreign_key', 'currency_id', CAST(account_id AS VARCHAR) FROM accounts WHERE currency_id NOT IN (SELECT currency_id FROM currencies)
  UNION ALL SELECT 'accounts', 'foreign_key', 'card_id', CAST(account_id AS VARCHAR) FROM accounts WHERE card_id NOT IN (SELECT card_id FROM cards)
  UNION ALL SELECT 'transactions', 'foreign_key', 'account_id', CAST(transaction_id AS VARCHAR) FROM transactions WHERE account_id NOT IN (SELECT account_id FROM accounts)
  UNION ALL SELECT 'transactions', 'foreign_key', 'currency_id', CAST(transaction_id AS VARCHAR) FROM transactions WHERE currency_id NOT IN (SELECT currency_id FROM currencies)
  UNION ALL SELECT 'exchange_rates', 'foreign_key', 'currency_id', CAST(currency_id AS VARCHAR) || '|' || exchange_date FROM exchange_rates WHERE currency_id NOT IN (SELECT currency_id FROM currencies)
  UNION ALL SELECT 'exchange_rates', 'type', 'exchange_date', CAST(currency_id AS VARCHAR) || '|' || exchange_date FROM exchange_rates
    WHERE NOT (regexp_full_match(exchange_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
               AND coalesce(strftime(CAST(try_strptime(exchange_date, '%d.%m.%Y') AS DATE), '%d.%m.%Y') = exchange_date, false))
)
"""

STREAM_STATEMENT_BGN_SQL = ACCOUNT_STATEMENT_BGN_SQL

DEACTIVATE_EXPIRED_CARDS_SQL = """
SELECT card_id, CASE WHEN changed THEN 0 ELSE state END AS state, changed
FROM (SELECT *, coalesce(state = 1 AND validation_date < TIMESTAMP '2025-06-01', false) AS changed FROM cards)
"""

HOLDER_BALANCES_SQL = """
WITH quotes AS (
  SELECT lower(rtrim(code)) AS code, arg_max(r.sell, (r.sell, r.buy)) AS rate
  FROM exchange_rates r JOIN currencies USING (currency_id) WHERE exchange_date = '02.06.2025' GROUP BY ALL
), valued AS (
  SELECT client_id, coalesce(lower(rtrim(c.code)) = 'bgn', false) AS home, q.rate, balance
  FROM accounts a LEFT JOIN currencies c USING (currency_id) LEFT JOIN quotes q ON q.code = lower(rtrim(c.code))
)
SELECT h.client_id, count(v.home) AS accounts, count(*) FILTER (WHERE NOT v.home AND v.rate IS NULL) AS missing,
       coalesce(sum(CASE WHEN v.home THEN balance ELSE round(CAST(balance AS DOUBLE) * v.rate, 4)::DECIMAL(19,4) END), 0) AS total_bgn
FROM holders h LEFT JOIN valued v USING (client_id) GROUP BY h.client_id
"""
