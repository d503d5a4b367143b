"""History, quality and ledger reports on one small set of logs.  All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from builders import bank_log
from tidemark.plans import bank, facts, ledger_reports

HOUR = [dt.datetime(2024, 1, 1, h) for h in range(3)]

LOGS = {
    "accounts": [
        {"id": "A", "ts": 10, "data": {"account_id": "a", "name": "n"}},
        {"id": "A", "ts": 20, "set": {"card_id": "c1", "savings_account_id": "s9"}},  # no savings account has this key
        {"id": "A", "ts": 30, "set": {}},
        {"id": "A", "ts": 40, "set": {"card_id": "c2", "savings_account_id": "s1"}},
        {"id": "B", "ts": 15, "data": {"account_id": "b", "name": "m"}},
        {"id": "B", "ts": 25, "set": {"card_id": "c0"}},
        {"id": "C", "ts": 60, "data": {"account_id": "b"}},
    ],
    "cards": [
        {"id": "K1", "ts": 5, "data": {"card_id": "c1", "monthly_limit": 100, "status": " pending ", "credit_used": 0}},
        {"id": "K1", "ts": 12, "set": {"status": "ACTIVE", "credit_used": 150}},
        {"id": "K1", "ts": 22, "set": {"credit_used": 180}, "arrived_at": HOUR[2]},
        {"id": "K1", "ts": 28, "set": {"credit_used": 50}, "arrived_at": HOUR[1]},
        {"id": "K1", "ts": 35, "set": {"status": "Closed "}},
        {"id": "K2", "ts": 6, "data": {"card_id": "c2", "monthly_limit": 10, "status": "ACTIVE", "credit_used": 20}},
        {"id": "K2", "ts": 45, "set": {"status": "active", "credit_used": 30}},
        {"id": "K3", "ts": 50, "set": {"credit_used": 1}},
        {"id": "K3", "ts": 50, "set": {"credit_used": 2}},
        {"id": "K3", "ts": 50, "set": {"credit_used": 1}},
    ],
    "savings_accounts": [
        {"id": "V", "ts": 7, "data": {"savings_account_id": "s1", "status": "ACTIVE", "interest_rate_percent": 1.5, "balance": 5}},
        {"id": "V", "ts": 8, "set": {"interest_rate_percent": 1.5}},
        {"id": "V", "ts": 42, "set": {"interest_rate_percent": 2.0, "balance": 9}},
        {"id": "V", "ts": None, "set": {"balance": 1}},
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reports"))
    for entity, events in LOGS.items():
        bank_log(spark, entity, events).write.parquet(f"{root}/{entity}.parquet")
    return root


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ledger_facts_name_version_object_and_switches(spark, folder, tmp_path):
    got = facts.ledger_fact_load(spark, folder, str(tmp_path / "facts"))
    day = dt.date(1970, 1, 1)
    assert rows(got) == sorted([
        ("a", 22, day, "card", -30, "A", 2, "K1", False), ("a", 28, day, "card", 130, "A", 2, "K1", False),
        ("a", 40, day, "card", 30, "A", 4, "K2", True), ("a", 42, day, "savings_account", 4, "A", 4, "V", False),
        ("a", 45, day, "card", -10, "A", 4, "K2", False)], key=repr)
    assert rows(got.select("account_id", "ts", "transaction", "amount")) == rows(bank.ledger_per_account_timeline(spark, folder))
    assert "day=1970-01-01" in os.listdir(tmp_path / "facts")


@pytest.mark.parametrize("report, purpose", [
    (ledger_reports.ledger_running_totals, "scan"), (ledger_reports.top_accounts_by_movements, "totals"),
    ])
def test_reports_that_read_movements_again_store_them(spark, folder, report, purpose):
    made = report(spark, folder)
    assert made.count() > 0 and made.inputFiles() and all(f"tidemark-{purpose}-" in f for f in made.inputFiles())
