"""Reference SQL (DuckDB dialect) for the bank's core outputs.

Each statement reads the logs as views named ``accounts``, ``cards`` and
``savings_accounts`` and states the result independently of the Spark plan:
plain windows per object and range joins instead of sliced scans and binned
joins.  The tests compare the Spark jobs with them.
"""

# Versions of the account log: one per event, fields filled forward per id.
ACCOUNT_HISTORY_SQL = """
WITH ev AS (
  SELECT id, ts AS tsb, data.account_id AS account_id,
         coalesce("set".name, data.name) AS name, coalesce("set".address, data.address) AS address,
         coalesce("set".phone_number, data.phone_number) AS phone_number,
         coalesce("set".email, data.email) AS email,
         "set".card_id AS card_id, "set".savings_account_id AS savings_account_id
  FROM accounts)
SELECT id, tsb,
  coalesce(CAST(lead(tsb) OVER (PARTITION BY id ORDER BY tsb ASC NULLS FIRST) - 1 AS DECIMAL(22,0)),
           CAST('9999999999999999999999' AS DECIMAL(22,0))) AS tse,
  last_value(account_id IGNORE NULLS) OVER w AS account_id,
  last_value(name IGNORE NULLS) OVER w AS name,
  last_value(address IGNORE NULLS) OVER w AS address,
  last_value(phone_number IGNORE NULLS) OVER w AS phone_number,
  last_value(email IGNORE NULLS) OVER w AS email,
  last_value(card_id IGNORE NULLS) OVER w AS card_id,
  last_value(savings_account_id IGNORE NULLS) OVER w AS savings_account_id
FROM ev
WINDOW w AS (PARTITION BY id ORDER BY tsb ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Versions of the card log.
CARD_HISTORY_SQL = """
WITH ev AS (
  SELECT id, ts AS tsb, data.card_id AS card_id, data.card_number AS card_number,
         coalesce("set".monthly_limit, data.monthly_limit) AS monthly_limit,
         coalesce("set".status, data.status) AS status,
         coalesce("set".credit_used, data.credit_used) AS credit_used
  FROM cards)
SELECT id, tsb,
  coalesce(CAST(lead(tsb) OVER (PARTITION BY id ORDER BY tsb ASC NULLS FIRST) - 1 AS DECIMAL(22,0)),
           CAST('9999999999999999999999' AS DECIMAL(22,0))) AS tse,
  last_value(card_id IGNORE NULLS) OVER w AS card_id,
  last_value(card_number IGNORE NULLS) OVER w AS card_number,
  last_value(monthly_limit IGNORE NULLS) OVER w AS monthly_limit,
  last_value(status IGNORE NULLS) OVER w AS status,
  last_value(credit_used IGNORE NULLS) OVER w AS credit_used
FROM ev
WINDOW w AS (PARTITION BY id ORDER BY tsb ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Versions of the savings log.
SAVINGS_ACCOUNT_HISTORY_SQL = """
WITH ev AS (
  SELECT id, ts AS tsb, data.savings_account_id AS savings_account_id,
         coalesce("set".status, data.status) AS status,
         coalesce("set".interest_rate_percent, data.interest_rate_percent) AS interest_rate_percent,
         coalesce("set".balance, data.balance) AS balance
  FROM savings_accounts)
SELECT id, tsb,
  coalesce(CAST(lead(tsb) OVER (PARTITION BY id ORDER BY tsb ASC NULLS FIRST) - 1 AS DECIMAL(22,0)),
           CAST('9999999999999999999999' AS DECIMAL(22,0))) AS tse,
  last_value(savings_account_id IGNORE NULLS) OVER w AS savings_account_id,
  last_value(status IGNORE NULLS) OVER w AS status,
  last_value(interest_rate_percent IGNORE NULLS) OVER w AS interest_rate_percent,
  last_value(balance IGNORE NULLS) OVER w AS balance
FROM ev
WINDOW w AS (PARTITION BY id ORDER BY tsb ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_HISTORIES = f"""ah AS ({ACCOUNT_HISTORY_SQL}), ch AS ({CARD_HISTORY_SQL}), sh AS ({SAVINGS_ACCOUNT_HISTORY_SQL})"""

_WIDEN = """
SELECT r.ts, r.id, r.name, r.address, r.phone_number, r.email, r.account_id, r.card_id, r.savings_account_id,
  c.id AS card_entity_id, c.card_number, c.monthly_limit, c.status AS card_status, c.card_id AS matched_card_id,
  c.credit_used, s.id AS savings_entity_id, s.savings_account_id AS matched_savings_account_id,
  s.status AS savings_status, s.interest_rate_percent, s.balance
FROM r
LEFT JOIN ch c ON c.card_id = r.card_id AND r.ts BETWEEN c.tsb AND c.tse
LEFT JOIN sh s ON s.savings_account_id = r.savings_account_id AND r.ts BETWEEN s.tsb AND s.tse
"""

# Joined history over the global timeline of all version starts.
JOINED_HISTORY_SQL = f"""
WITH {_HISTORIES},
t AS (SELECT tsb AS ts FROM ah UNION SELECT tsb FROM ch UNION SELECT tsb FROM sh),
r AS (SELECT t.ts, a.* FROM t JOIN ah a ON t.ts BETWEEN a.tsb AND a.tse)
{_WIDEN}
"""

# Joined history restricted to each account's own change instants.
JOINED_HISTORY_PER_ACCOUNT_SQL = f"""
WITH {_HISTORIES},
av AS (SELECT * FROM ah WHERE tsb IS NOT NULL AND tsb <= tse),
inst AS (
  SELECT id, tsb AS a_tsb, tsb AS ts FROM av
  UNION SELECT a.id, a.tsb, c.tsb FROM av a JOIN ch c ON c.card_id = a.card_id AND c.tsb BETWEEN a.tsb AND a.tse
  UNION SELECT a.id, a.tsb, s.tsb FROM av a JOIN sh s
        ON s.savings_account_id = a.savings_account_id AND s.tsb BETWEEN a.tsb AND a.tse),
r AS (SELECT i.ts, a.* FROM inst i JOIN av a ON a.id = i.id AND a.tsb = i.a_tsb)
{_WIDEN}
"""

_DELTAS = """
SELECT ts,
  lag(credit_used) OVER (PARTITION BY account_id ORDER BY ts) - credit_used AS card,
  balance - lag(balance) OVER (PARTITION BY account_id ORDER BY ts) AS save,
  account_id
FROM j
"""


def _ledger(joined_sql: str) -> str:
    return f"""
WITH j AS ({joined_sql}), d AS ({_DELTAS})
SELECT account_id, ts, 'savings_account' AS transaction, save AS amount FROM d WHERE save <> 0
UNION ALL
SELECT account_id, ts, 'card' AS transaction, card AS amount FROM d WHERE card <> 0
"""


def _counts(joined_sql: str) -> str:
    return f"""
WITH j AS ({joined_sql}), d AS ({_DELTAS})
SELECT account_id,
  CAST(sum(CASE WHEN save <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS saving_trn,
  CAST(sum(CASE WHEN card <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS card_trn,
  CAST(sum((CASE WHEN save <> 0 THEN 1 ELSE 0 END) + (CASE WHEN card <> 0 THEN 1 ELSE 0 END)) AS BIGINT) AS total_trn
FROM d GROUP BY account_id
"""


# Movements inferred from the global-timeline joined history.
TRANSACTION_LEDGER_SQL = _ledger(JOINED_HISTORY_SQL)
# Movement counts per account from the global-timeline joined history.
TRANSACTION_COUNTS_SQL = _counts(JOINED_HISTORY_SQL)
# Movements inferred from the per-account joined history.
LEDGER_PER_ACCOUNT_TIMELINE_SQL = _ledger(JOINED_HISTORY_PER_ACCOUNT_SQL)
# Movement counts per account from the per-account joined history.
COUNTS_PER_ACCOUNT_TIMELINE_SQL = _counts(JOINED_HISTORY_PER_ACCOUNT_SQL)
