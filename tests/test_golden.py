"""The small bank scenario end to end: histories, joined histories, deltas, ledger, counts."""

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import golden_logs
from tidemark.functions.columns import OPEN_END
from tidemark.operators.history import entity_history
from tidemark.operators.movements import transaction_counts, transaction_deltas, transaction_ledger
from tidemark.plans.bank import joined_history_from, joined_history_per_account_from


@pytest.fixture(scope="module")
def histories(spark):
    logs = golden_logs(spark)
    return tuple(entity_history(logs[e], entity=e) for e in ("accounts", "cards", "savings_accounts"))


def test_account_history_intervals(histories):
    rows = sorted((r.id, r.tsb, r.tse, r.email, r.card_id, r.savings_account_id) for r in histories[0].collect())
    assert rows == [
        ("acct1", 100, Decimal(119), "x@example.com", None, None),
        ("acct1", 120, Decimal(159), "x@example.com", "c1", "s1"),
        ("acct1", 160, Decimal(199), "z@example.com", "c1", "s1"),
        ("acct1", 200, OPEN_END, "z@example.com", "c2", "s1"),
        ("acct2", 150, OPEN_END, "y@example.com", None, None),
    ]


def test_history_columns_follow_payload_order(histories):
    assert histories[0].columns == ["id", "tsb", "tse", "account_id", "name", "address", "phone_number", "email",
                                    "card_id", "savings_account_id"]
    assert histories[1].columns == ["id", "tsb", "tse", "card_id", "card_number", "monthly_limit", "status",
                                    "credit_used"]


def test_card_and_savings_history(histories):
    cards = sorted((r.id, r.tsb, r.tse, r.credit_used, r.status) for r in histories[1].collect())
    assert cards == [
        ("card1", 110, Decimal(129), 0, "PENDING"), ("card1", 130, Decimal(169), 300, "ACTIVE"),
        ("card1", 170, Decimal(209), 50, "ACTIVE"), ("card1", 210, OPEN_END, 50, "CLOSED"),
        ("card2", 190, Decimal(219), 0, "ACTIVE"), ("card2", 220, OPEN_END, 80, "ACTIVE"),
    ]
    sav = sorted((r.tsb, r.balance, r.interest_rate_percent) for r in histories[2].collect())
    assert sav == [(90, 500, 1.5), (140, 900, 1.5), (170, 650, 1.5), (180, 650, 2.5)]


def test_global_joined_history(histories):
    j = joined_history_from(*histories)
    rows = j.collect()
    assert len(rows) == 21
    a1 = sorted((r.ts, r.card_id, r.credit_used, r.balance) for r in rows if r.account_id == "a1")
    assert a1 == [
        (100, None, None, None), (110, None, None, None), (120, "c1", 0, 500), (130, "c1", 300, 500),
        (140, "c1", 300, 900), (150, "c1", 300, 900), (160, "c1", 300, 900), (170, "c1", 50, 650),
        (180, "c1", 50, 650), (190, "c1", 50, 650), (200, "c2", 0, 650), (210, "c2", 0, 650), (220, "c2", 80, 650),
    ]
    assert sorted(r.ts for r in rows if r.account_id == "a2") == list(range(150, 221, 10))


def test_deltas_ledger_and_counts_agree_between_timelines(histories):
    expected = sorted([("a1", 130, "card", -300), ("a1", 140, "savings_account", 400), ("a1", 170, "card", 250),
                       ("a1", 170, "savings_account", -250), ("a1", 200, "card", 50), ("a1", 220, "card", -80)])
    for joined in (joined_history_from(*histories), joined_history_per_account_from(*histories)):
        deltas = transaction_deltas(joined)
        led = sorted(tuple(r) for r in transaction_ledger(deltas).collect())
        assert led == expected
        counts = {r.account_id: (r.saving_trn, r.card_trn, r.total_trn) for r in transaction_counts(deltas).collect()}
        assert counts == {"a1": (2, 4, 6), "a2": (0, 0, 0)}


def test_per_account_history_rows(histories):
    rows = joined_history_per_account_from(*histories).collect()
    assert sorted((r.account_id, r.ts) for r in rows) == sorted(
        [("a1", t) for t in (100, 120, 130, 140, 160, 170, 180, 200, 220)] + [("a2", 150)])
    assert len(rows) == 10
