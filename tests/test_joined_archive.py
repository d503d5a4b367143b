"""The joined history as segments: expanded, stored by day, and as the base of movements.  All events are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from builders import bank_log
from tidemark.functions.columns import DAY_MS
from tidemark.operators.history import entity_history
from tidemark.operators.linked import _blocks, _divided, busy_owners, joined_at_changes
from tidemark.operators.movements import transaction_deltas
from tidemark.operators.scan import ROWS_PER_TASK
from tidemark.plans import bank


def _events() -> dict[str, list[dict]]:
    """Accounts that switch links, a key shared by two cards, one that changes hands, and quiet days."""
    rng, at = random.Random(2), lambda day, ms: day * DAY_MS + ms
    accounts = [{"id": f"a{i}", "ts": at(i % 3, i), "data": {"account_id": f"A{i}", "name": f"n{i}"}} for i in range(6)]
    accounts += [{"id": f"a{i}", "ts": at(rng.randrange(6), rng.randrange(DAY_MS)),
                  "set": {"card_id": f"c{rng.randrange(4)}", "savings_account_id": f"s{rng.randrange(3)}"}} for i in range(5) for _ in range(3)]
    cards = [{"id": f"k{i}", "ts": at(0, 5 + i), "data": {"card_id": f"c{min(i, 2)}", "credit_used": i}} for i in range(4)]
    cards += [{"id": "k0", "ts": at(3, 77), "data": {"card_id": "c3"}}]
    cards += [{"id": f"k{rng.randrange(4)}", "ts": at(rng.choice([1, 2, 5]), rng.randrange(DAY_MS)), "set": {"credit_used": rng.randrange(50)}} for _ in range(30)]
    savings = [{"id": f"v{i}", "ts": at(0, 50 + i), "data": {"savings_account_id": f"s{i}", "balance": 100}} for i in range(2)]
    savings += [{"id": f"v{i % 2}", "ts": at(rng.randrange(8), rng.randrange(DAY_MS)), "set": {"balance": rng.randrange(500)}} for i in range(20)]
    return {"accounts": accounts, "cards": cards, "savings_accounts": savings}


@pytest.fixture(scope="module")
def histories(spark):
    return tuple(entity_history(bank_log(spark, e, rows), entity=e, most_rows=len(rows)).cache() for e, rows in _events().items())


def _plain_join(histories) -> list[tuple]:
    """Every instant with every account version, and every card and savings version, compared one by one."""
    accounts, cards, savings = [[r for r in h.collect() if r.tsb is not None and r.tsb <= r.tse] for h in histories]
    valid = lambda rows, t, **key: [r for r in rows if r.tsb <= t <= r.tse and all(v is not None and r[k] == v for k, v in key.items())]
    out = []
    for t in sorted({r.tsb for rows in (accounts, cards, savings) for r in rows}):
        for a in valid(accounts, t):
            for c in valid(cards, t, card_id=a.card_id) or [None]:
                for s in valid(savings, t, savings_account_id=a.savings_account_id) or [None]:
                    out.append((t, a.id, a.account_id, c and c.id, c and c.credit_used, s and s.id, s and s.balance))
    return out


def _short(rows) -> list[tuple]:
    return [(r.ts, r.id, r.account_id, r.card_entity_id, r.credit_used, r.savings_entity_id, r.balance) for r in rows]


def test_segments_give_the_joined_history(histories):
    assert sorted(_short(bank.joined_history_from(*histories).collect()), key=str) == sorted(_plain_join(histories), key=str)


def test_deltas_between_segments_equal_those_of_all_rows(histories):
    joined = bank.joined_history_from(*histories)
    several = {r.account_id for r in joined.groupBy("account_id", "ts").count().where("count > 1").collect()}
    plain, made = ([tuple(r) for r in d.collect() if r.account_id not in several]
                   for d in (transaction_deltas(joined), bank.global_deltas(*histories, most_rows=100)))
    assert len(made) > 100 and sorted(made, key=str) == sorted(plain, key=str)


def test_busy_owners_are_joined_in_slices(histories):
    links = bank.bank_links(*histories[1:])
    whole, sliced = (joined_at_changes(histories[0], bank.ACCOUNT_COLUMNS, links, True, rows_per_slice=n) for n in (10**6, 20))
    assert 0 < busy_owners(histories[0], links, 20).count() < 6
    assert sorted(map(str, whole.collect())) == sorted(map(str, sliced.collect()))


def test_objects_of_busy_owners_stay_out_of_the_other_join(histories):
    accounts, cards, savings = histories
    objects = lambda rows: {r.id for r in rows.select("id").distinct().collect()}
    linked = lambda owners: {r.card_id for r in owners.select("card_id").distinct().collect()} - {None}
    named = lambda keys: objects(cards.where(F.col("card_id").isin(*keys)))
    for owner in ("a0", "a1", "a2", "a3"):
        busiest, others = accounts.where(F.col("id") == owner), accounts.where(F.col("id").isin("a4", "a5"))
        theirs, rest = _divided(bank.bank_links(cards, savings)[0], busiest, others)
        assert objects(theirs.history) == named(linked(busiest))
        assert objects(rest.history) == objects(cards) - (named(linked(busiest)) - named(linked(others)))


def test_rows_of_an_owner_are_dealt_once(histories):
    joined = joined_at_changes(histories[0], bank.ACCOUNT_COLUMNS, bank.bank_links(*histories[1:]), most_rows=100)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    last = plan[:plan.index("Union")]
    assert last.count("Window") >= 2 and last.count("Exchange") == 1


def test_owners_of_many_events_are_dealt_to_tasks_by_their_number(histories):
    links, n_rows = bank.bank_links(*histories[1:]), 10_000_000  # as counted by a caller; the rows themselves are few
    left, dealt_out = (joined_at_changes(histories[0], bank.ACCOUNT_COLUMNS, links, most_rows=n) for n in (100, n_rows))
    assert dealt_out.rdd.getNumPartitions() == n_rows // ROWS_PER_TASK
    assert sorted(map(str, left.collect())) == sorted(map(str, dealt_out.collect()))


def test_blocks_name_an_end_only_where_no_version_follows(histories):
    # four cards end open, and k0 leaves its first key on day 3
    cards = bank.bank_links(*histories[1:])[0]
    ends = [s["_end"] for r in _blocks(cards, None).collect() for s in r["_of"]]
    assert sorted(e for e in ends if e is not None) == [3 * DAY_MS + 76] + 4 * [2**63 - 1]
