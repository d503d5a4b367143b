"""JSON logs, the batch job, SQL stages, exports and restatements on small logs.

All events and files are made up for the tests, deliberately broken ones included.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json

import pytest

from builders import GOLDEN, golden_logs
from tidemark.operators.history import entity_history, state_as_of
from tidemark.plans import bank, exports, history_reports, ledger_reports, stages
from tidemark.sources import json_logs
from tidemark.sources.changelog import read_log
from tidemark.sources.json_logs import read_json_log


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("bank"))
    for e, log in golden_logs(spark).items():
        log.write.parquet(f"{root}/{e}.parquet")
    return root


def write_json(root, logs, dumps=json.dumps):
    for entity, events in logs.items():
        (root / entity).mkdir(parents=True)
        (root / entity / "a.json").write_text(dumps(events[:1], indent=2))
        (root / entity / "b.json").write_text(dumps(events[1:], indent=2))
    return str(root)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("large_file", [json_logs.LARGE_FILE, 3], ids=["whole", "by event"])
def test_json_values_keep_their_written_form(spark, tmp_path, monkeypatch, large_file):
    monkeypatch.setattr(json_logs, "LARGE_FILE", large_file)
    files = {"a": '[{"id": "x", "ts": 5.0, "set": {"credit_used": 1500.0, "monthly_limit": "7", "channel": "web"}}]',
             "b": '{"id": "y", "ts": 6, "set": {"credit_used": 1.5, "status": " \\u00e9 "}}', "c": "[]", "d": " \n",
             "e": '[{"id": "z"}, null]', "f": '[{"id": "cut off"'}
    (tmp_path / "cards").mkdir()
    for name, text in files.items():
        (tmp_path / "cards" / name).write_text(text)
    got = rows(read_json_log(spark, str(tmp_path), "cards").select("id", "ts", "set.credit_used", "set.monthly_limit", "set.status"))
    assert got == sorted([("x", 5, 1500, None, None), ("y", 6, None, None, " é "), (None,) * 5, (None,) * 5], key=repr)
    with pytest.raises(FileNotFoundError, match="accounts"):
        read_json_log(spark, str(tmp_path), "accounts")


def test_sql_stages(spark, folder):
    assert rows(stages.analyst_sql_stages(spark, folder)) == [("acct1", "a1", 80, 650, 570), ("acct2", "a2", 0, 0, 0)]
    with pytest.raises(RuntimeError, match="'second'"):
        stages.analyst_sql_stages(spark, folder, [("first_stage", "SELECT 1 AS x"), ("second", "SELECT y FROM first_stage")])


def test_rolled_logs_give_the_same_states(spark, folder, tmp_path):
    got = exports.changelog_rollover(spark, folder, cut=170, out_dir=str(tmp_path))
    assert {(r.id, r.ts) for r in got.where("is_image").collect()} == {
        ("acct1", 160), ("acct2", 150), ("card1", 130), ("sav1", 140)}
    for e in GOLDEN:
        old, new = read_log(spark, folder, e), read_log(spark, str(tmp_path), e)
        assert new.schema == old.schema and new.count() < old.count()
        for t in (170, 185, 205, 500):
            assert rows(state_as_of(entity_history(new), t)) == rows(state_as_of(entity_history(old), t))


def test_export_hides_values_and_keeps_joins(spark, folder, tmp_path):
    out = exports.pseudonymised_log_export(spark, folder, "key", str(tmp_path))
    token = hmac.new(hashlib.sha256(b"key").digest(), b"account_id:a1", "sha256").hexdigest()
    assert token in {r.account_id for r in out.select("account_id").collect()}
    assert not {"x@example.com", "One", "c1", "acct1"} & {v for r in out.collect() for v in r}
    moved = lambda root: rows(bank.transaction_ledger_of(spark, root).drop("account_id"))
    assert moved(str(tmp_path)) == moved(folder)


def test_month_end_restatements(spark, tmp_path):
    at = lambda month, day: dt.datetime(2024, month, day, tzinfo=dt.timezone.utc)
    ms = lambda t: int(t.timestamp() * 1000)
    made = [("s", at(1, 5), at(1, 5), 10), ("s", at(1, 20), at(3, 2), 30), ("s", at(4, 1), at(4, 1), 5),
            ("late", at(2, 1), at(3, 1), 7), ("fine", at(1, 1), at(1, 1), 1)]
    log = spark.createDataFrame([(i, ms(t), (None, None, None, b), None, a) for i, t, a, b in made],
                                read_log(spark, _empty(spark, tmp_path), "savings_accounts").schema)
    log.write.mode("overwrite").parquet(f"{tmp_path}/savings_accounts.parquet")
    got = rows(history_reports.month_end_restatements(spark, str(tmp_path)))
    assert got == sorted([("s", dt.date(2024, 1, 1), 10, 30, 20), ("s", dt.date(2024, 2, 1), 10, 30, 20),
                          ("late", dt.date(2024, 2, 1), None, 7, 7)], key=repr)


def _empty(spark, folder):
    golden_logs(spark)["savings_accounts"].limit(0).write.parquet(f"{folder}/savings_accounts.parquet")
    assert history_reports.month_end_restatements(spark, str(folder)).count() == 0
    return str(folder)


def test_outflows_after_contact_changes(spark, folder):
    # acct1's email changes at 160, and 250 leave its savings account at 170
    got = ledger_reports.contact_change_outflows(spark, folder, window_ms=10)
    assert rows(got) == [("acct1", 160, "a1", True, False, 1, -250)]
    assert ledger_reports.contact_change_outflows(spark, folder, window_ms=9).count() == 0
