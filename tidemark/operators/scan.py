"""Ordered per-key scans that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  In
change logs a single object (a corporate card, a treasury account) can carry a
tenth or more of all events, so that task would hold a tenth of the data.

``ordered_scan`` computes the usual prefix operations -- last non-null value so
far (forward fill), previous row's value (lag) and next row's value (lead) --
as a two-level parallel scan:

1. Keys with more than ``rows_per_slice`` rows are cut into slices of about
   that many rows each, at quantiles of a sample of their times, so that a burst
   is spread like any other stretch.  Rows are counted by groups of keys, so that
   finding the hot ones shuffles next to nothing; ordinary keys that share a hot
   key's group are cut with it.  At most ``N / rows_per_slice`` groups and cuts
   result, which bounds the broadcast table.
2. The window runs per ``(key, slice)``; ordinary keys form a single slice.
3. For hot keys only, one summary row per ``(key, slice)`` (the last filled
   values, first and last raw values) is scanned per key to give each slice
   what it inherits from earlier slices and what follows it.  A hot key with
   ``n`` rows has at most ``n / rows_per_slice + 2`` slices, and a group holds one
   key in ``KEY_GROUPS``, so the summary is small and is broadcast.
4. Rows of hot keys take the inherited values through that broadcast join;
   rows of ordinary keys are final after step 2, and the big side is never
   shuffled a second time.

Rows tied on the order columns fall in one slice, so peer semantics of a
``RANGE`` frame are preserved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tidemark.session import stored

# Rows one task handles for a single key before the key is cut into slices.
DEFAULT_ROWS_PER_SLICE = 1_000_000
# Sampled rows per slice: with 200, a slice of twice the target is some ten deviations away.
SAMPLES_PER_SLICE = 200
MOST_CUTS_BITS = 24
# Rows dealt to one task, which sorts them in memory.
ROWS_PER_TASK = 250_000
# Groups that keys are counted in when hot ones are looked for.
KEY_GROUPS = 1 << 14

_SLICE = "__slice"
_RN = "__rn"
_HOT = "__hot"


def key_group(keys: Sequence[str]) -> Column:
    """One of ``KEY_GROUPS`` groups, in which all rows of a key lie.  Counts of groups shuffle far less than those of keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).cast("int")


def rows_and_largest_group(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """All rows, and a bound on those of the largest key."""
    n, top = df.groupBy(key_group(keys)).count().agg(F.sum("count"), F.max("count")).first()
    return n or 0, top or 0


def dealt(df: DataFrame, keys: Sequence[str], n_rows: int | None) -> DataFrame:
    """The rows of a key together, in as many tasks as ``n_rows`` rows need to be sorted in memory.

    Left to itself, Spark sizes tasks by compressed bytes.  Sorted histories compress so well
    that such a task holds millions of rows and writes them to disk again while it sorts.
    Few rows, or rows that nobody counted, are left to Spark.
    """
    if n_rows is None or n_rows <= DEFAULT_ROWS_PER_SLICE:
        return df
    return df.repartition(-(-n_rows // ROWS_PER_TASK), *keys)


def hot_key_cuts(df: DataFrame, keys: Sequence[str], time_col: str, rows_per_slice: int) -> DataFrame:
    """``__group, __cuts``: ascending times that cut the timed rows of a hot key, and of the few in its group, into slices.

    Rows are sampled by their hash, so the same rows give the same cuts again.
    """
    timed = df.where(F.col(time_col).isNotNull())
    hot = timed.groupBy(key_group(keys).alias("__group")).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > rows_per_slice).drop("__n")
    every = max(1, rows_per_slice // SAMPLES_PER_SLICE)
    sample = timed.where(F.pmod(F.xxhash64(*timed.columns), F.lit(every)) == 0).select(key_group(keys).alias("__group"), time_col).join(hot, "__group")
    place = F.row_number().over(Window.partitionBy("__group").orderBy(time_col))
    chosen = sample.withColumn("__at", place).where(F.col("__at") % max(1, rows_per_slice // every) == 0)
    return chosen.groupBy("__group").agg(F.array_sort(F.collect_set(time_col)).alias("__cuts"))


def cuts_up_to(time: Column, cuts: Column, most_bits: int = MOST_CUTS_BITS) -> Column:
    """How many of at most ``2 ** (most_bits + 1) - 1`` ascending ``cuts`` are at or before ``time``, by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in range(most_bits, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        (n + step <= F.size(cuts)) & (F.get(cuts, n + step - 1) <= time), n + step).otherwise(n))


def with_time_slices(df: DataFrame, keys: Sequence[str], time_col: str, rows_per_slice: int) -> DataFrame:
    """Add ``__slice`` (0 for ordinary keys, a time slice for hot keys, -1 for
    untimed rows of hot keys) and ``__hot``."""
    plan = hot_key_cuts(df, keys, time_col, rows_per_slice)
    tagged = df.join(F.broadcast(plan), key_group(keys) == F.col("__group"), "left").withColumn(_HOT, F.col("__cuts").isNotNull())
    slice_col = (
        F.when(F.col("__cuts").isNull(), F.lit(0))
        .when(F.col(time_col).isNull(), F.lit(-1))
        .otherwise(cuts_up_to(F.col(time_col), F.col("__cuts")))
    )
    return tagged.withColumn(_SLICE, slice_col.cast("int")).drop("__group", "__cuts")


def _plus_carry(local: str, carry: str) -> Column:
    """Local running sum plus the total of earlier slices (absent for ordinary keys)."""
    return F.when(F.col(carry).isNull(), F.col(local)).otherwise(F.coalesce(F.col(local), F.lit(0)) + F.col(carry))


def _frame(w: WindowSpec, peers: bool) -> WindowSpec:
    """All rows up to this one, tied ones included with ``peers``."""
    between = w.rangeBetween if peers else w.rowsBetween
    return between(Window.unboundedPreceding, Window.currentRow)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fill: Mapping[str, str] | None = None,
    lead: Mapping[str, str] | None = None,
    lag: Mapping[str, str] | None = None,
    cumsum: Mapping[str, str] | None = None,
    peers: bool = False,
    rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
    most_rows: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Per-key prefix operations in ``order`` (ascending, nulls first).

    ``fill``  maps output column -> source column: the last non-null source
              value among rows of the key ordered at or before this row.  With
              ``peers=True`` rows tied on ``order`` see each other (a ``RANGE``
              frame); otherwise the frame ends at the row itself.
    ``lead``  maps output -> source: the source value of the next row.
    ``lag``   maps output -> source: the source value of the previous row.
    ``cumsum`` maps output -> source: the sum of source values over the same
              frame as ``fill`` (nulls add nothing).

    Null keys form one group.  The first ``order`` column must be numeric; it
    is used to cut hot keys into slices.  A caller that has counted its keys passes
    ``most_rows``, the rows of the largest: where one slice holds them, none is looked for.
    ``n_rows`` is the number of all rows, if known, by which they are dealt to tasks.
    """
    fill, lead, lag, cumsum = dict(fill or {}), dict(lead or {}), dict(lag or {}), dict(cumsum or {})
    outs = set(fill) | set(lead) | set(lag) | set(cumsum)
    base_cols = df.columns
    if most_rows is not None and most_rows <= rows_per_slice:
        w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
        frame = _frame(w, peers)
        return dealt(df, keys, n_rows).select(
            *[c for c in base_cols if c not in outs],
            *[F.last(src, ignorenulls=True).over(frame).alias(o) for o, src in fill.items()],
            *[F.lead(src).over(w).alias(o) for o, src in lead.items()],
            *[F.lag(src).over(w).alias(o) for o, src in lag.items()],
            *[F.sum(src).over(frame).alias(o) for o, src in cumsum.items()])
    part = [*keys, _SLICE]
    d = dealt(with_time_slices(df, keys, order[0], rows_per_slice), part, n_rows)
    # The hot flag is constant per key; partitioning on it too lets the
    # hot-only summary below filter before its window instead of after.
    w = Window.partitionBy(*part, _HOT).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    frame = _frame(w, peers)
    local_cols = [F.row_number().over(w).alias(_RN)]
    local_cols += [F.last(src, ignorenulls=True).over(frame).alias(f"__f_{o}") for o, src in fill.items()]
    local_cols += [F.lead(src).over(w).alias(f"__n_{o}") for o, src in lead.items()]
    local_cols += [F.lag(src).over(w).alias(f"__p_{o}") for o, src in lag.items()]
    local_cols += [F.sum(src).over(frame).alias(f"__s_{o}") for o, src in cumsum.items()]
    local = d.select("*", *local_cols)

    summary = local.where(F.col(_HOT)).groupBy(*part).agg(
        F.max(_RN).alias("__cnt"),
        *[F.max_by(f"__f_{o}", _RN).alias(f"__sf_{o}") for o in fill],
        *[F.min_by(src, _RN).alias(f"__sn_{o}") for o, src in lead.items()],
        *[F.max_by(src, _RN).alias(f"__sp_{o}") for o, src in lag.items()],
        *[F.sum(src).alias(f"__ss_{o}") for o, src in cumsum.items()],
    )
    ws = Window.partitionBy(*keys).orderBy(_SLICE)
    carry = summary.select(
        *[F.col(c).alias(f"__c{c}") for c in part],
        "__cnt",
        *[
            F.last(f"__sf_{o}", ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias(f"__cf_{o}")
            for o in fill
        ],
        *[F.lead(f"__sn_{o}").over(ws).alias(f"__cn_{o}") for o in lead],
        *[F.lag(f"__sp_{o}").over(ws).alias(f"__cp_{o}") for o in lag],
        *[F.sum(f"__ss_{o}").over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias(f"__cs_{o}") for o in cumsum],
    )
    # Ordinary keys find no carry row: their local values are already final.
    joined = local.join(F.broadcast(carry), [F.col(c).eqNullSafe(F.col(f"__c{c}")) for c in part], "left")
    result_cols = [F.coalesce(F.col(f"__f_{o}"), F.col(f"__cf_{o}")).alias(o) for o in fill]
    result_cols += [
        F.when(F.col(_RN) == F.col("__cnt"), F.col(f"__cn_{o}")).otherwise(F.col(f"__n_{o}")).alias(o) for o in lead
    ]
    result_cols += [
        F.when(F.col(_RN) == F.lit(1), F.col(f"__cp_{o}")).otherwise(F.col(f"__p_{o}")).alias(o) for o in lag
    ]
    result_cols += [_plus_carry(f"__s_{o}", f"__cs_{o}").alias(o) for o in cumsum]
    return joined.select(*[c for c in base_cols if c not in outs], *result_cols)


def counted_scan(df: DataFrame, keys: Sequence[str], most_rows: int | None, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
                 **scan) -> DataFrame:
    """``ordered_scan`` over rows that are costly to build.

    Unless the caller knows that a slice holds each key, the rows are stored and the
    largest key is bounded, since a scan of hot keys reads its input several times.
    """
    n_rows = None
    if most_rows is None or most_rows > rows_per_slice:
        df = stored(df, "scan")
        n_rows, most_rows = rows_and_largest_group(df, keys)
    return ordered_scan(df, keys, rows_per_slice=rows_per_slice, most_rows=most_rows, n_rows=n_rows, **scan)
