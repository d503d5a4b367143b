"""Small change logs built in the tests.  All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark.sources.changelog import BANK_ENTITIES


def _row(spec, ev):
    data_fields = [f.name for f in spec.data_fields]
    set_fields = [f.name for f in spec.set_fields]
    data = ev.get("data")
    patch = ev.get("set")
    return (
        ev["id"], ev.get("ts"),
        None if data is None else tuple(data.get(f) for f in data_fields),
        None if patch is None else tuple(patch.get(f) for f in set_fields),
        ev.get("arrived_at"),
    )


def bank_log(spark: SparkSession, entity: str, events: list[dict]):
    spec = BANK_ENTITIES[entity]
    return spark.createDataFrame([_row(spec, e) for e in events], spec.schema)


GOLDEN = {
    "accounts": [
        {"id": "acct1", "ts": 100, "data": {"account_id": "a1", "name": "One", "address": "1 Main",
                                             "phone_number": "555-1", "email": "x@example.com"}},
        {"id": "acct1", "ts": 120, "set": {"card_id": "c1", "savings_account_id": "s1"}},
        {"id": "acct2", "ts": 150, "data": {"account_id": "a2", "name": "Two", "address": "2 Main",
                                             "phone_number": "555-2", "email": "y@example.com"}},
        {"id": "acct1", "ts": 160, "set": {"email": "z@example.com"}},
        {"id": "acct1", "ts": 200, "set": {"card_id": "c2"}},
    ],
    "cards": [
        {"id": "card1", "ts": 110, "data": {"card_id": "c1", "card_number": "no-1", "monthly_limit": 1000,
                                             "status": "PENDING", "credit_used": 0}},
        {"id": "card1", "ts": 130, "set": {"credit_used": 300, "status": "ACTIVE"}},
        {"id": "card1", "ts": 170, "set": {"credit_used": 50}},
        {"id": "card2", "ts": 190, "data": {"card_id": "c2", "card_number": "no-2", "monthly_limit": 2000,
                                             "status": "ACTIVE", "credit_used": 0}},
        {"id": "card1", "ts": 210, "set": {"status": "CLOSED"}},
        {"id": "card2", "ts": 220, "set": {"credit_used": 80}},
    ],
    "savings_accounts": [
        {"id": "sav1", "ts": 90, "data": {"savings_account_id": "s1", "status": "ACTIVE",
                                           "interest_rate_percent": 1.5, "balance": 500}},
        {"id": "sav1", "ts": 140, "set": {"balance": 900}},
        {"id": "sav1", "ts": 170, "set": {"balance": 650}},
        {"id": "sav1", "ts": 180, "set": {"interest_rate_percent": 2.5}},
    ],
}


def golden_logs(spark: SparkSession):
    return {e: bank_log(spark, e, evs) for e, evs in GOLDEN.items()}
