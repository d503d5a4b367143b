"""Entity history: sparse change events to complete versions with validity intervals.

Each event yields one version.  A version's fields are the last non-null event
values of its object up to and including the events tied with it on time, so a
null never clears a value and a second initial image overrides field by field.
The version is valid on the closed interval ``[tsb, tse]``: from its event
time to one millisecond before the next event of the object, the last version
ending at ``OPEN_END``.  Tied events all receive the merged state; all but one
get the empty interval ``[ts, ts - 1]``.  Events without time sort first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import TSE_TYPE, open_end
from tidemark.functions.payload import PayloadField, payload_fields
from tidemark.operators.scan import DEFAULT_ROWS_PER_SLICE, ordered_scan


def sparse_events(log: DataFrame, fields: list[PayloadField], key: str = "id", ts: str = "ts",
                  base: str = "data", patch: str = "set") -> DataFrame:
    """One sparse row per event: ``id, tsb`` and each field's event value."""
    return log.select(
        F.col(key).alias("id"),
        F.col(ts).cast("long").alias("tsb"),
        *[f.event_value(base, patch).alias(f.name) for f in fields],
    )


def entity_history(
    log: DataFrame,
    key: str = "id",
    ts: str = "ts",
    base: str = "data",
    patch: str = "set",
    entity: str | None = None,
    rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
    most_rows: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Versioned history of any change log: ``id, tsb, tse`` and the payload fields.

    One shuffle on ``id`` (plus a small one for hot objects, see
    ``ordered_scan``); no row passes through the driver.  ``most_rows`` is the
    number of events of the largest object and ``n_rows`` that of all, if known.
    """
    fields = payload_fields(log.schema, base, patch, entity)
    events = sparse_events(log, fields, key, ts, base, patch)
    scanned = ordered_scan(
        events,
        keys=["id"],
        order=["tsb"],
        fill={f"__v_{f.name}": f.name for f in fields},
        lead={"__next_ts": "tsb"},
        peers=True,
        rows_per_slice=rows_per_slice,
        most_rows=most_rows,
        n_rows=n_rows,
    )
    tse = F.coalesce((F.col("__next_ts") - F.lit(1)).cast(TSE_TYPE), open_end())
    return scanned.select(
        "id", "tsb", tse.alias("tse"), *[F.col(f"__v_{f.name}").alias(f.name) for f in fields]
    )


def timed_versions(history: DataFrame) -> DataFrame:
    """Versions that hold for some time: non-null start and a non-empty interval.

    Per object they tile time from its first event onwards without gaps.
    """
    return history.where(F.col("tsb").isNotNull() & (F.col("tsb") <= F.col("tse")))


def current_state(history: DataFrame) -> DataFrame:
    """The open version of each object with a timed event: its latest state."""
    cols = [c for c in history.columns if c not in ("id", "tsb", "tse")]
    return history.where(F.col("tsb").isNotNull() & (F.col("tse") == open_end())).select(
        "id", F.col("tsb").alias("last_change_ts"), *cols
    )


def state_as_of(history: DataFrame, as_of: int) -> DataFrame:
    """Each object's version valid at the instant ``as_of`` (at most one per object)."""
    cols = [c for c in history.columns if c not in ("id", "tsb", "tse")]
    t = F.lit(as_of).cast("long")
    return history.where((F.col("tsb") <= t) & (F.col("tse") >= t.cast(TSE_TYPE))).select("id", "tsb", *cols)
