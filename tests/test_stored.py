"""Landed files, stored histories and reports on small logs.

All events and files are made up for the tests, deliberately broken ones included.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from builders import GOLDEN, bank_log, golden_logs
from tidemark.operators.history import entity_history
from tidemark.operators.movements import transaction_deltas, transaction_ledger
from tidemark.plans import bank, history_reports


def landing(spark, files):
    """(name, entity, minute of 2025, events or text) as landing files."""
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(n, e, start + dt.timedelta(minutes=m), b if isinstance(b, str) else json.dumps(b)) for n, e, m, b in files]
    return spark.createDataFrame(rows, "file_name string, entity string, landed_at timestamp, body string")


def card(i, ts):
    return {"id": i, "ts": ts, "set": {"credit_used": ts}}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The golden logs as a folder of tables."""
    root = str(tmp_path_factory.mktemp("bank"))
    for e, log in golden_logs(spark).items():
        log.write.parquet(f"{root}/{e}.parquet")
    return root


def test_change_points_give_the_global_ledger(spark, folder, tmp_path):
    moved = {**GOLDEN, "cards": [*GOLDEN["cards"], {"id": "card1", "ts": 175, "data": {"card_id": "c9", "credit_used": 70}},
                                 {"id": "card1", "ts": 185, "data": {"card_id": "c1", "credit_used": 20}}]}
    for logs in (GOLDEN, moved):
        histories = [entity_history(bank_log(spark, e, logs[e]), entity=e) for e in ("accounts", "cards", "savings_accounts")]
        want = transaction_ledger(transaction_deltas(bank.joined_history_from(*histories)))
        got = transaction_ledger(bank.change_point_deltas(*histories))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []


def test_first_rows_of_the_joined_history(spark, folder):
    every = sorted(r.ts for r in bank.joined_history(spark, folder).collect())
    assert [r.ts for r in history_reports.joined_history_first_rows(spark, folder, 5).collect()] == every[:5]


def test_first_rows_need_no_later_events(spark, folder, monkeypatch):
    read = []
    monkeypatch.setattr(history_reports, "entity_history", lambda log, entity: read.append(log) or entity_history(log, entity=entity))
    assert history_reports.joined_history_first_rows(spark, folder, 2).count() == 2
    assert [max((r.ts for r in log.collect()), default=None) for log in read] == [100, 110, 90]


def savings(spark, root, events):
    bank_log(spark, "savings_accounts", events).write.parquet(f"{root}/savings_accounts.parquet")
    return str(root)


def ms(*day):
    return int(dt.datetime(*day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_daily_balance(spark, tmp_path):
    root = savings(spark, tmp_path, [
        {"id": "s", "ts": ms(2024, 12, 28, 5), "data": {"balance": 1}}, {"id": "s", "ts": ms(2024, 12, 30), "set": {"balance": 2}},
        {"id": "s", "ts": ms(2024, 12, 30, 9), "set": {"balance": 3}}, {"id": "new", "ts": ms(2025, 2, 1), "data": {"balance": 9}}])
    got = sorted((r.id, r.day.day, r.balance) for r in history_reports.daily_savings_balance(spark, root).collect())
    assert got == [("s", 28, 1), ("s", 29, 1), ("s", 30, 3), ("s", 31, 3)]


def test_trend_of_large_balances(spark, tmp_path):
    root = savings(spark, tmp_path, [
        {"id": "s", "ts": ms(2024, 10, 5), "data": {"balance": 1_400_000_000}}, {"id": "s", "ts": ms(2024, 12, 5), "set": {"balance": 1_400_000_001}},
        {"id": "flat", "ts": ms(2024, 11, 5), "data": {"balance": 7}}])
    got = {r.id: r for r in history_reports.balance_trend_fit(spark, root).collect()}
    assert got["s"].n_points == 3 and math.isclose(got["s"].slope, 0.5, rel_tol=1e-6) and math.isclose(got["s"].r2, 0.75, abs_tol=1e-6)
    assert got["flat"].slope == 0 and got["flat"].r2 is None
