"""Analysts' SQL over the entity histories, in named stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.bank import history_of
from tidemark.session import new_work_dir
from tidemark.sources.changelog import BANK_ENTITIES

_CURRENT = "tsb IS NOT NULL AND tse = 9999999999999999999999"

NET_POSITIONS = (
    ("debts", f"SELECT card_id, sum(credit_used) AS debt FROM v_flat_cards WHERE {_CURRENT} GROUP BY card_id"),
    ("balances", f"""SELECT savings_account_id, sum(balance) AS balance FROM v_flat_savings_accounts
                     WHERE {_CURRENT} GROUP BY savings_account_id"""),
    ("net_positions", f"""
        SELECT a.id, a.account_id, coalesce(d.debt, 0) AS debt, coalesce(b.balance, 0) AS balance,
               coalesce(b.balance, 0) - coalesce(d.debt, 0) AS net_position
        FROM (SELECT * FROM v_flat_accounts WHERE {_CURRENT}) a
        LEFT JOIN debts d ON a.card_id = d.card_id
        LEFT JOIN balances b ON a.savings_account_id = b.savings_account_id"""),
)


def _publish(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Store rows and make them a temporary view, so that later stages don't compute them again."""
    rows.write.parquet(f"{folder}/{name}")
    stored = rows.sparkSession.read.parquet(f"{folder}/{name}")
    stored.createOrReplaceTempView(name)
    return stored


def analyst_sql_stages(spark: SparkSession, root: str, stages: Sequence[tuple[str, str]] = NET_POSITIONS) -> DataFrame:
    """Run ``(name, SQL)`` stages in order and return the last one's rows.

    Statements see the histories as ``v_flat_<log>`` and earlier stages by
    name.  A stage that fails ends the run with an error naming it.  By default:
    every account's balance less its card debt.
    """
    if not stages:
        raise ValueError("no stage given")
    folder = new_work_dir(spark, "sql-stages")
    for entity in BANK_ENTITIES:
        _publish(history_of(spark, root, entity), f"v_flat_{entity}", folder)
    for name, sql in stages:
        try:
            result = _publish(spark.sql(sql), name, folder)
        except Exception as exc:
            raise RuntimeError(f"stage '{name}' failed: {exc}") from exc
    return result
