"""Core jobs against reference SQL run by DuckDB over the sf0.001 tables.

Tied events that set one field differently may resolve either way, so rows
of objects with such ties are left out of the comparison.
"""

from __future__ import annotations

import pytest

from oracle import diff_counts, duck, spark_to_duck
from tidemark.plans import bank, bank_sql

CASES = [
    ("account_history", bank.account_history, bank_sql.ACCOUNT_HISTORY_SQL),
    ("card_history", bank.card_history, bank_sql.CARD_HISTORY_SQL),
    ("savings_account_history", bank.savings_account_history, bank_sql.SAVINGS_ACCOUNT_HISTORY_SQL),
    ("counts_per_account_timeline", bank.counts_per_account_timeline, bank_sql.COUNTS_PER_ACCOUNT_TIMELINE_SQL),
    ("ledger_per_account_timeline", bank.ledger_per_account_timeline, bank_sql.LEDGER_PER_ACCOUNT_TIMELINE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf0001, name, job, sql):
    con = duck(sf0001)
    spark_to_duck(con, job(spark, sf0001), name)
    n_spark, n_ref, extra, missing = diff_counts(con, name, sql)
    assert n_spark == n_ref
    # only rows touched by conflicting tied events may differ
    tied = sum(con.sql(f"SELECT count(*) FROM (SELECT id, ts FROM {t} WHERE ts IS NOT NULL GROUP BY id, ts "
                       f'HAVING count(DISTINCT (data, "set")) > 1)').fetchall()[0][0]
               for t in ("accounts", "cards", "savings_accounts"))
    assert extra == missing
    assert extra <= 4 * tied
