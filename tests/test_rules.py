"""Edge rules of the history builder and the joins, checked against brute force."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from builders import GOLDEN, bank_log
from tidemark.functions.columns import OPEN_END
from tidemark.functions.payload import payload_fields
from tidemark.operators.history import entity_history
from tidemark.operators.scan import ROWS_PER_TASK, ordered_scan, with_time_slices
from tidemark.plans.bank import joined_history_from
from tidemark.operators.movements import transaction_deltas, transaction_ledger


def _log(spark, rows, data="x bigint, y bigint", patch="x bigint, y bigint"):
    schema = f"id string, ts bigint, data struct<{data}>, set struct<{patch}>"
    return spark.createDataFrame(rows, schema)


def test_null_never_clears_and_second_image_merges(spark):
    h = entity_history(_log(spark, [("o", 10, (1, 1), None), ("o", 20, None, (None, None)), ("o", 30, (2, None), None)]))
    assert sorted((r.tsb, r.x, r.y) for r in h.collect()) == [(10, 1, 1), (20, 1, 1), (30, 2, 1)]


def test_tied_events_share_merged_state(spark):
    h = entity_history(_log(spark, [("o", 10, (1, 1), None), ("o", 20, None, (2, None)), ("o", 20, None, (None, 3))]))
    rows = sorted((r.tsb, r.tse, r.x, r.y) for r in h.collect())
    assert rows == [(10, Decimal(19), 1, 1), (20, Decimal(19), 2, 3), (20, OPEN_END, 2, 3)]


def test_untimed_events_sort_first(spark):
    h = entity_history(_log(spark, [("o", None, None, (None, 7)), ("o", 10, (1, None), None)]))
    rows = sorted((r.tsb is None, r.tsb, r.tse, r.x, r.y) for r in h.collect())
    assert rows == [(False, 10, OPEN_END, 1, 7), (True, None, Decimal(9), None, 7)]


def test_numeric_widening_and_conflicts(spark):
    fields = payload_fields(T.StructType.fromDDL("id string, ts bigint, data struct<x: bigint>, set struct<x: double>"))
    assert [(f.name, f.dtype) for f in fields] == [("x", T.DoubleType())]
    with pytest.raises(TypeError, match="'x'"):
        payload_fields(T.StructType.fromDDL("id string, ts bigint, data struct<x: bigint>, set struct<x: string>"))
    with pytest.raises(ValueError, match="'ts'"):
        payload_fields(T.StructType.fromDDL("id string, ts bigint, data struct<ts: bigint>"))


def test_missing_patch_payload(spark):
    log = spark.createDataFrame([("o", 1, (5,))], "id string, ts bigint, data struct<x: bigint>")
    assert [(r.tsb, r.x) for r in entity_history(log).collect()] == [(1, 5)]


def test_sliced_scan_equals_plain_window(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{i % 7}"
        ts = rnd.choice([None] + list(range(40)))
        rows.append((key, ts, rnd.choice([None, rnd.randint(0, 9)]), rnd.randint(-5, 5)))
    df = spark.createDataFrame(rows, "k string, t bigint, v bigint, a bigint")
    kw = dict(keys=["k"], order=["t"], fill={"f": "v"}, lead={"n": "t"}, lag={"p": "t"}, cumsum={"s": "a"}, peers=True)
    small = ordered_scan(df, rows_per_slice=20, **kw).select("k", "t", "v", "a", "f", "s")
    plain = ordered_scan(df, rows_per_slice=10**9, **kw).select("k", "t", "v", "a", "f", "s")
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    # lead and lag see the same multiset of neighbour times whatever the slicing
    for col in ("n", "p"):
        a = sorted(map(tuple, ordered_scan(df, rows_per_slice=20, **kw).groupBy("k", "t", col).count().collect()), key=str)
        b = sorted(map(tuple, ordered_scan(df, rows_per_slice=10**9, **kw).groupBy("k", "t", col).count().collect()), key=str)
        assert a == b


def test_global_join_follows_business_key_changes(spark):
    # a card object whose key changes from c1 to c9: account links to c1 must lose it
    accounts = bank_log(spark, "accounts", [
        {"id": "A", "ts": 10, "data": {"account_id": "a"}},
        {"id": "A", "ts": 11, "set": {"card_id": "c1"}},
        {"id": "B", "ts": 12, "data": {"account_id": "b"}},
    ])
    cards = bank_log(spark, "cards", [
        {"id": "K", "ts": 5, "data": {"card_id": "c1", "credit_used": 10}},
        {"id": "K", "ts": 20, "data": {"card_id": "c9", "credit_used": 30}},
        {"id": "K", "ts": 25, "set": {"credit_used": 40}},
    ])
    savings = bank_log(spark, "savings_accounts", [{"id": "S", "ts": 15, "data": {"savings_account_id": "s"}}])
    hs = [entity_history(x, entity=e) for x, e in ((accounts, "accounts"), (cards, "cards"),
                                                   (savings, "savings_accounts"))]
    rows = sorted((r.ts, r.card_entity_id, r.credit_used) for r in joined_history_from(*hs).collect()
                  if r.account_id == "a")
    assert rows == [(10, None, None), (11, "K", 10), (12, "K", 10), (15, "K", 10), (20, None, None), (25, None, None)]
    led = sorted(tuple(r) for r in transaction_ledger(transaction_deltas(joined_history_from(*hs))).collect())
    assert led == []


def test_a_burst_of_a_hot_key_is_cut_into_even_slices(spark):
    hour, year = 3_600_000, 365 * 86_400_000
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 4 > 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 500)).alias("key"),
        # nine of ten events within one hour of the year
        F.when(F.col("id") % 10 > 0, year // 2 + F.pmod(F.xxhash64("id"), F.lit(hour))).otherwise(
            F.pmod(F.xxhash64("id"), F.lit(year))).alias("t"))
    sliced = with_time_slices(rows, ["key"], "t", 1000).groupBy("key", "__slice").count().collect()
    hot = [r["count"] for r in sliced if r.key == "hot"]
    assert sum(hot) == 30_000 and max(hot) <= 2000 and len(hot) >= 15
    assert {r["__slice"] for r in sliced if r.key != "hot"} == {0}


def test_many_rows_are_dealt_to_tasks_that_sort_them_in_memory(spark):
    ten_million = 10_000_000  # as counted by a caller; the rows themselves are few
    log = bank_log(spark, "cards", GOLDEN["cards"])
    dealt_out = entity_history(log, n_rows=ten_million, most_rows=5)
    assert dealt_out.rdd.getNumPartitions() == ten_million // ROWS_PER_TASK
    assert sorted(dealt_out.collect(), key=repr) == sorted(entity_history(log, most_rows=5).collect(), key=repr)
