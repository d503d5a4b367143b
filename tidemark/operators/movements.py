"""Money movements inferred from consecutive balances of one account.

Each measure is compared with the previous row of the same account in time
order.  A liability (debt on a card) moves by *previous minus current*, so a
charge is negative and a repayment positive; an asset (a savings balance)
moves by *current minus previous*, so a deposit is positive.  The first value
seen has no predecessor and is not a movement; switching to another card or
savings account reports the difference between the two as one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_ROWS_PER_SLICE, counted_scan


@dataclass(frozen=True)
class Measure:
    column: str      # measure in the joined rows
    delta: str       # output delta column
    flag: str        # output change flag (1 when the delta is non-zero)
    label: str       # transaction label in the ledger
    liability: bool  # True: previous minus current


CARD_DEBT = Measure("credit_used", "card", "c", "card", liability=True)
SAVINGS_BALANCE = Measure("balance", "save", "b", "savings_account", liability=False)
BANK_MEASURES = (CARD_DEBT, SAVINGS_BALANCE)


def transaction_deltas(
    joined: DataFrame,
    key: str = "account_id",
    time: str = "ts",
    measures: tuple[Measure, ...] = BANK_MEASURES,
    rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
    most_rows: int | None = None,
    keep: Sequence[str] = (),
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Signed deltas and change flags for every joined row: ``ts, card, save, c, b, account_id``.

    Null keys form one group.  Rows of one key tied on time are ordered
    arbitrarily.  ``most_rows`` bounds the rows of a key, if known, ``keep`` names
    further columns of the result, and ``previous`` maps new ones to columns whose
    value in the key's row before they take.
    """
    previous = dict(previous or {})
    narrow = joined.select(time, key, *dict.fromkeys([*[m.column for m in measures], *keep, *previous.values()]))
    lag = {f"__prev_{m.column}": m.column for m in measures} | previous
    scanned = counted_scan(narrow, [key], most_rows, rows_per_slice, order=[time], lag=lag)
    out = [F.col(time).alias("ts")]
    for m in measures:
        prev, cur = F.col(f"__prev_{m.column}"), F.col(m.column)
        out.append((prev - cur if m.liability else cur - prev).alias(m.delta))
    deltas = scanned.select(*out, F.col(key).alias("account_id"), *keep, *previous)
    flags = [F.when(F.coalesce(F.col(m.delta) != 0, F.lit(False)), 1).otherwise(0).cast("int").alias(m.flag)
             for m in measures]
    # column order: ts, card, save, c, b, account_id
    return deltas.select("ts", *[m.delta for m in measures], *flags, "account_id", *keep, *previous)


def transaction_counts(deltas: DataFrame, measures: tuple[Measure, ...] = BANK_MEASURES) -> DataFrame:
    """Movements per account: ``account_id, saving_trn, card_trn, total_trn``.

    A partial (map-side) aggregation, so a busy account costs one row per task.
    """
    sums = {m.flag: F.sum(m.flag).cast("long") for m in measures}
    saving = sums.get("b", F.lit(0).cast("long"))
    card = sums.get("c", F.lit(0).cast("long"))
    return deltas.groupBy("account_id").agg(
        saving.alias("saving_trn"), card.alias("card_trn"), (saving + card).alias("total_trn")
    )


def transaction_ledger(deltas: DataFrame, measures: tuple[Measure, ...] = BANK_MEASURES) -> DataFrame:
    """One row per non-zero movement: ``account_id, ts, transaction, amount``."""
    order = sorted(measures, key=lambda m: 0 if m.label == "savings_account" else 1)
    labelled = deltas.select("account_id", "ts", *[F.col(m.delta).alias(m.label) for m in order])
    long_form = labelled.unpivot(["account_id", "ts"], [m.label for m in order], "transaction", "amount")
    return long_form.where(F.col("amount") != 0)
