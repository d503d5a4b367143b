"""The bank's three change logs: histories, joined histories, deltas, counts and ledger.

Accounts link to one card and one savings account at a time through the
business keys ``card_id`` and ``savings_account_id``.  The joined history
shows each account with its linked objects as they stood at each instant:

* ``joined_history`` uses the global timeline -- every instant at which any
  object of the bank changed -- so it grows as accounts x instants.
* ``joined_history_per_account`` keeps only the instants at which the account
  or one of its linked objects changed.  It grows with the logs and is the
  form to run at scale; the movements it yields are the same whenever each
  business key belongs to one object.

Every function takes the folder holding the logs (``<root>/<entity>.parquet``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import entity_history
from tidemark.operators.linked import Link, joined_at_changes
from tidemark.operators.movements import BANK_MEASURES, transaction_counts, transaction_deltas, transaction_ledger
from tidemark.operators.scan import key_group
from tidemark.operators.temporal import event_timeline, interval_join
from tidemark.session import stored
from tidemark.sources.changelog import BANK_ENTITIES, read_log

ACCOUNT_COLUMNS = ["id", "name", "address", "phone_number", "email", "account_id", "card_id", "savings_account_id"]
# (card history column, joined column)
CARD_COLUMNS = [
    ("id", "card_entity_id"),
    ("card_number", "card_number"),
    ("monthly_limit", "monthly_limit"),
    ("status", "card_status"),
    ("card_id", "matched_card_id"),
    ("credit_used", "credit_used"),
]
SAVINGS_COLUMNS = [
    ("id", "savings_entity_id"),
    ("savings_account_id", "matched_savings_account_id"),
    ("status", "savings_status"),
    ("interest_rate_percent", "interest_rate_percent"),
    ("balance", "balance"),
]
JOINED_COLUMNS = ["ts", *ACCOUNT_COLUMNS, *[j for _, j in CARD_COLUMNS], *[j for _, j in SAVINGS_COLUMNS]]
# The history columns that movements depend on.
MOVEMENT_COLUMNS = ("id", "tsb", "tse", "account_id", "card_id", "savings_account_id", "credit_used", "balance")


def history_of(spark: SparkSession, root: str, entity: str) -> DataFrame:
    log = read_log(spark, root, entity)
    n_rows, most_rows = event_counts({entity: log})[entity]
    return entity_history(log, entity=entity, most_rows=most_rows, n_rows=n_rows)


def account_history(spark: SparkSession, root: str) -> DataFrame:
    return history_of(spark, root, "accounts")


def card_history(spark: SparkSession, root: str) -> DataFrame:
    return history_of(spark, root, "cards")


def savings_account_history(spark: SparkSession, root: str) -> DataFrame:
    return history_of(spark, root, "savings_accounts")


def event_counts(logs: Mapping[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """For each log its events and a bound on those of its largest object, from one count that all scans of a job share."""
    groups = reduce(DataFrame.unionByName, [log.select(F.lit(e).alias("log"), key_group(["id"]).alias("group")) for e, log in logs.items()])
    largest = groups.groupBy("log", "group").count().groupBy("log").agg(F.sum("count").alias("n"), F.max("count").alias("top"))
    return dict.fromkeys(logs, (0, 0)) | {r.log: (r.n, r.top) for r in largest.collect()}


class BankHistories(NamedTuple):
    """The three histories and the events of all logs, which no object and what it links to exceeds."""

    accounts: DataFrame
    cards: DataFrame
    savings: DataFrame
    most_rows: int


def counted_histories(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> BankHistories:
    """The three histories, or those of their ``columns`` that a job needs.

    Jobs read them several times, so they are written once, side by side, as Parquet
    in the shared folder.  That also cuts their lineage, so a lost executor does not
    recompute the logs."""
    logs = {e: read_log(spark, root, e) for e in BANK_ENTITIES}
    counts = event_counts(logs)

    def build(entity: str) -> DataFrame:
        n_rows, most_rows = counts[entity]
        history = entity_history(logs[entity], entity=entity, most_rows=most_rows, n_rows=n_rows)
        return stored(history.select(*[c for c in history.columns if columns is None or c in columns]), entity)

    with ThreadPoolExecutor(len(logs)) as pool:
        return BankHistories(*pool.map(build, logs), sum(n for n, _ in counts.values()))


def bank_histories(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three histories alone."""
    return counted_histories(spark, root, columns)[:3]


def widen_with_links(rows: DataFrame, cards: DataFrame, savings: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Attach to each ``(ts, account fields)`` row the card and savings versions
    valid at ``ts`` whose business key equals the account's link; nulls when
    none, one row per combination when several objects share a key.  Columns
    that the histories lack are left out."""
    c = cards.select(*[F.col(s).alias(t) for s, t in CARD_COLUMNS if s in cards.columns],
                     F.col("tsb").alias("__c_tsb"), F.col("tse").alias("__c_tse"))
    s = savings.select(*[F.col(a).alias(b) for a, b in SAVINGS_COLUMNS if a in savings.columns],
                       F.col("tsb").alias("__s_tsb"), F.col("tse").alias("__s_tse"))
    out = interval_join(rows, c, "ts", "__c_tsb", "__c_tse", keys=[("card_id", "matched_card_id")], how="left")
    out = interval_join(out, s, "ts", "__s_tsb", "__s_tse",
                        keys=[("savings_account_id", "matched_savings_account_id")], how="left")
    return out.select(*[c for c in JOINED_COLUMNS if c in out.columns], *keep)


def joined_segments(accounts: DataFrame, cards: DataFrame, savings: DataFrame, most_rows: int | None = None) -> DataFrame:
    """The joined history as segments: ``ts, until`` and the state that holds from one to the other.

    An account's joined state changes only at its own change points, so its rows at
    all instants between two of them are the same.  Segments grow with the logs, the
    joined history with accounts x instants.
    """
    return _joined(accounts, cards, savings, most_rows, with_key_exits=True)


def _joined(accounts: DataFrame, cards: DataFrame, savings: DataFrame, most_rows: int | None, with_key_exits: bool) -> DataFrame:
    fields = [c for c in ACCOUNT_COLUMNS if c in accounts.columns]
    return joined_at_changes(accounts, fields, bank_links(cards, savings), with_key_exits, most_rows)


def bank_links(cards: DataFrame, savings: DataFrame) -> list[Link]:
    """How accounts link to both histories; columns that these lack are left out."""
    return [Link(h, key, key, [f for f in fields if f[0] in h.columns])
            for h, key, fields in ((cards, "card_id", CARD_COLUMNS), (savings, "savings_account_id", SAVINGS_COLUMNS))]


def at_instants(segments: DataFrame, instants: DataFrame) -> DataFrame:
    """Each segment once for every instant ``at`` that it covers."""
    return interval_join(instants.select(F.col("ts").alias("at")), segments, "at", "ts", "until")


def joined_history_from(accounts: DataFrame, cards: DataFrame, savings: DataFrame, most_rows: int | None = None) -> DataFrame:
    """Global-timeline joined history of three histories: its segments at every instant.

    The big output is produced by one join; no keyed lookup or window runs over it.
    """
    segments = stored(joined_segments(accounts, cards, savings, most_rows), "segments")
    rows = at_instants(segments, event_timeline(accounts, cards, savings))
    return rows.select(F.col("at").alias("ts"), *JOINED_COLUMNS[1:])


def joined_history_per_account_from(accounts: DataFrame, cards: DataFrame, savings: DataFrame,
                                    most_rows: int | None = None, with_key_exits: bool = False) -> DataFrame:
    """The joined history at each account's own change points; columns that the histories lack are left out."""
    return _joined(accounts, cards, savings, most_rows, with_key_exits).drop("until")


def joined_history(spark: SparkSession, root: str) -> DataFrame:
    return joined_history_from(*counted_histories(spark, root))


def joined_history_per_account(spark: SparkSession, root: str) -> DataFrame:
    return joined_history_per_account_from(*counted_histories(spark, root))


def transaction_deltas_of(spark: SparkSession, root: str) -> DataFrame:
    return global_deltas(*counted_histories(spark, root, MOVEMENT_COLUMNS))


def global_deltas(accounts: DataFrame, cards: DataFrame, savings: DataFrame, most_rows: int | None = None) -> DataFrame:
    """The deltas of every row of the global joined history.

    They are taken between segments.  At later instants of a segment nothing moves:
    a delta is zero there, or null where the account has no such object.
    """
    moves = transaction_deltas(joined_segments(accounts, cards, savings, most_rows), most_rows=most_rows,
                               keep=["until", *[m.column for m in BANK_MEASURES]])
    rows, first = at_instants(stored(moves, "moves"), event_timeline(accounts, cards, savings)), F.col("at") == F.col("ts")
    delta = [F.when(first, F.col(m.delta)).when(F.col(m.column).isNotNull(), 0).alias(m.delta) for m in BANK_MEASURES]
    flags = [F.when(first, F.col(m.flag)).otherwise(0).alias(m.flag) for m in BANK_MEASURES]
    return rows.select(F.col("at").alias("ts"), *delta, *flags, "account_id")


def change_point_deltas(accounts: DataFrame, cards: DataFrame, savings: DataFrame, most_rows: int | None = None) -> DataFrame:
    """The deltas of the global joined history at its accounts' change points.

    Between them the global rows of an account with one row an instant repeat the
    one before, so their deltas are zero or null.  An ``account_id`` with several
    rows an instant (a ``card_id`` shared by card objects, or a null ``account_id``)
    can differ from row to row at every instant; such deltas are left out here.
    """
    joined = joined_history_per_account_from(accounts, cards, savings, most_rows, with_key_exits=True)
    return transaction_deltas(joined, most_rows=most_rows)


def per_account_deltas(accounts: DataFrame, cards: DataFrame, savings: DataFrame, most_rows: int | None = None) -> DataFrame:
    """The deltas of the joined history per account."""
    return transaction_deltas(joined_history_per_account_from(accounts, cards, savings, most_rows), most_rows=most_rows)


def transaction_counts_of(spark: SparkSession, root: str) -> DataFrame:
    return transaction_counts(change_point_deltas(*counted_histories(spark, root, MOVEMENT_COLUMNS)))


def transaction_ledger_of(spark: SparkSession, root: str) -> DataFrame:
    return transaction_ledger(change_point_deltas(*counted_histories(spark, root, MOVEMENT_COLUMNS)))


def ledger_per_account_timeline(spark: SparkSession, root: str) -> DataFrame:
    return ledger_from_histories(*counted_histories(spark, root, MOVEMENT_COLUMNS))


def counts_per_account_timeline(spark: SparkSession, root: str) -> DataFrame:
    return transaction_counts(per_account_deltas(*counted_histories(spark, root, MOVEMENT_COLUMNS)))


def ledger_from_histories(accounts: DataFrame, cards: DataFrame, savings: DataFrame, most_rows: int | None = None) -> DataFrame:
    """Per-account-timeline ledger of three histories."""
    return transaction_ledger(per_account_deltas(accounts, cards, savings, most_rows))
