"""Reports over single entity histories: states, calendars, runs and changes.

Sequential comparisons within one object (previous version, runs of
versions) use ``ordered_scan`` so that a hot object is cut into slices instead
of landing in one task.  Calendar reports expand each version only over the
days or months it covers, which is bounded by the calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    DAY_MS, TSE_TYPE, date_to_ms, ms_to_date, ms_to_month, normalized_status, open_end, ts_to_ms,
)
from tidemark.functions.payload import payload_fields
from tidemark.operators.history import current_state, entity_history, state_as_of, timed_versions
from tidemark.operators.scan import ordered_scan
from tidemark.operators.temporal import event_timeline, interval_join
from tidemark.plans.bank import (
    ACCOUNT_COLUMNS, account_history, bank_histories, card_history, savings_account_history, widen_with_links,
)
from tidemark.session import checkpointed, stored
from tidemark.sources.changelog import BANK_ENTITIES, read_log

MID_2024 = 1719792000000        # 2024-07-01T00:00:00Z
END_2024_MS = 1735689599999     # last millisecond of 2024


def _capped_end(tse_col: str = "tse") -> F.Column:
    """``tse`` as a long, the open end mapped to the largest long."""
    return F.when(F.col(tse_col) >= F.lit(2**63 - 1).cast(TSE_TYPE), F.lit(2**63 - 1)).otherwise(
        F.col(tse_col).cast("long"))


# --- current state and as-of -------------------------------------------------

def current_accounts(spark: SparkSession, root: str) -> DataFrame:
    return current_state(account_history(spark, root))


def current_cards(spark: SparkSession, root: str) -> DataFrame:
    return current_state(card_history(spark, root))


def current_savings_accounts(spark: SparkSession, root: str) -> DataFrame:
    return current_state(savings_account_history(spark, root))


def account_state_as_of(spark: SparkSession, root: str, as_of: int = MID_2024) -> DataFrame:
    return state_as_of(account_history(spark, root), as_of)


def card_state_as_of(spark: SparkSession, root: str, as_of: int = MID_2024) -> DataFrame:
    return state_as_of(card_history(spark, root), as_of)


def savings_state_as_of(spark: SparkSession, root: str, as_of: int = MID_2024) -> DataFrame:
    return state_as_of(savings_account_history(spark, root), as_of)


def joined_snapshot_as_of(spark: SparkSession, root: str, as_of: int = MID_2024) -> DataFrame:
    """The joined history at one instant: each version valid at ``as_of``, widened.

    Restricting every history to ``as_of`` first leaves at most one version per
    object, so the joins are plain equi-joins on the business keys.
    """
    a, c, s = (account_history(spark, root), card_history(spark, root), savings_account_history(spark, root))
    t = F.lit(as_of).cast("long")
    valid = (F.col("tsb") <= t) & (F.col("tse") >= t.cast(TSE_TYPE))
    rows = a.where(valid).select(t.alias("ts"), *ACCOUNT_COLUMNS)
    return widen_with_links(rows, c.where(valid), s.where(valid))


def joined_history_first_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` earliest rows of the global joined history in time order.

    From the first account event on, every instant has a row at least, so only the
    ``n`` earliest such instants are joined, and events after them are left out.
    """
    logs = {e: read_log(spark, root, e) for e in BANK_ENTITIES}
    start = logs["accounts"].agg(F.min("ts")).first()[0]
    instants = checkpointed(event_timeline(*logs.values(), col="ts").where(F.col("ts") >= F.lit(start)).orderBy("ts").limit(n))
    last = instants.agg(F.max("ts")).first()[0]
    accounts, cards, savings = [
        stored(entity_history(log.where(F.col("ts").isNull() | (F.col("ts") <= F.lit(last))), entity=e), e) for e, log in logs.items()]
    states = interval_join(instants, timed_versions(accounts).select("tsb", "tse", *ACCOUNT_COLUMNS), "ts", "tsb", "tse")
    return widen_with_links(states.select("ts", *ACCOUNT_COLUMNS), cards, savings).orderBy("ts").limit(n)


def scd2_account_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Account history as a type-2 dimension: surrogate key, version number,
    timestamp validity and current flag.

    The surrogate key is a 64-bit hash of ``(id, tsb)``, stable across reloads
    and computed without any global numbering pass.
    """
    versions = timed_versions(account_history(spark, root))
    numbered = ordered_scan(versions.withColumn("__one", F.lit(1)), keys=["id"], order=["tsb"],
                            cumsum={"__version": "__one"})
    fields = ["account_id", "name", "address", "phone_number", "email", "card_id", "savings_account_id"]
    valid_to = F.when(F.col("tse") == open_end(), F.lit(None)).otherwise(F.timestamp_millis(F.col("tse").cast("long")))
    return numbered.select(
        F.xxhash64("id", "tsb").alias("account_key"),
        "id",
        F.col("__version").cast("int").alias("version"),
        F.timestamp_millis("tsb").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *fields,
    )


# --- calendars ----------------------------------------------------------------

def _end_of_day_states(history: DataFrame, end_day: str, cols: list[str]) -> DataFrame:
    """For every object and day from its first day through ``end_day``: the
    version valid at the day's last millisecond.

    Versions tile an object's time, so each is repeated for the days whose last
    millisecond it covers and no join is needed.
    """
    versions = timed_versions(history)
    after = date_to_ms(F.date_add(F.lit(dt.date.fromisoformat(end_day)), 1))
    # the last covered day ends at or before the version does
    until = F.date_sub(ms_to_date(F.least(_capped_end(), after - F.lit(1)) + F.lit(1)), 1)
    from_day = ms_to_date("tsb")
    return versions.where((from_day <= until) & (F.col("tsb") <= F.col("tse"))).select(
        "id", F.explode(F.sequence(from_day, until)).alias("day"), *cols)


def daily_savings_balance(spark: SparkSession, root: str, end_day: str = "2024-12-31") -> DataFrame:
    return _end_of_day_states(savings_account_history(spark, root), end_day, ["savings_account_id", "balance"])


def daily_card_utilization(spark: SparkSession, root: str, end_day: str = "2024-12-31") -> DataFrame:
    states = _end_of_day_states(card_history(spark, root), end_day, ["card_id", "credit_used", "monthly_limit"])
    util = F.when(F.col("monthly_limit") != 0, F.col("credit_used").cast("double") / F.col("monthly_limit"))
    return states.select("id", "day", "card_id", "credit_used", "monthly_limit", util.alias("utilization"))


def _month_ends_2024(versions: DataFrame) -> DataFrame:
    """Each version once per 2024 month whose last millisecond it covers:
    adds ``month`` (first day) and ``m`` (1..12)."""
    end = F.least(_capped_end(), F.lit(END_2024_MS))
    # month m is covered when tsb <= end_of(m) <= tse, end_of(m) = start(m + 1) - 1
    months = F.sequence(ms_to_month("tsb"), ms_to_month(end), F.expr("INTERVAL 1 MONTH"))
    exploded = versions.where(F.col("tsb") <= F.lit(END_2024_MS)).withColumn("month", F.explode(months))
    eom = date_to_ms(F.add_months(F.col("month"), 1)) - F.lit(1)
    return exploded.where((F.col("tsb") <= eom) & (F.col("tse") >= eom.cast(TSE_TYPE))
                          & (F.year("month") == 2024)).withColumn("m", F.month("month"))


def month_end_savings_totals(spark: SparkSession, root: str) -> DataFrame:
    versions = timed_versions(savings_account_history(spark, root))
    at_ends = _month_ends_2024(versions)
    closed = normalized_status("status") == F.lit("CLOSED")
    totals = at_ends.groupBy("month").agg(
        F.sum(F.when(closed, 0).otherwise(1)).cast("long").alias("n_open"),
        F.sum(F.when(closed, 1).otherwise(0)).cast("long").alias("n_closed"),
        F.coalesce(F.sum("balance"), F.lit(0)).cast("long").alias("total_balance"),
    )
    calendar = spark.range(1, 13).select(F.make_date(F.lit(2024), F.col("id").cast("int"), F.lit(1)).alias("month"))
    return calendar.join(totals, "month", "left").select(
        "month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_open", "n_closed", "total_balance")])


def average_monthly_balance(spark: SparkSession, root: str, last_month: str = "2024-12") -> DataFrame:
    """Time-weighted average balance per object and calendar month."""
    versions = timed_versions(savings_account_history(spark, root)).where(F.col("balance").isNotNull())
    y, m = (int(x) for x in last_month.split("-"))
    horizon = dt.date(y + (m == 12), m % 12 + 1, 1)
    horizon_ms = int(dt.datetime(horizon.year, horizon.month, 1, tzinfo=dt.timezone.utc).timestamp() * 1000) - 1
    end = F.least(_capped_end(), F.lit(horizon_ms))
    exploded = versions.where(F.col("tsb") <= F.lit(horizon_ms)).withColumn(
        "month", F.explode(F.sequence(ms_to_month("tsb"), ms_to_month(end), F.expr("INTERVAL 1 MONTH"))))
    m_start = date_to_ms(F.col("month"))
    m_end = date_to_ms(F.add_months(F.col("month"), 1)) - F.lit(1)
    overlap = F.least(end, m_end) - F.greatest(F.col("tsb"), m_start) + F.lit(1)
    parts = exploded.select("id", "month", overlap.alias("ov"), "balance").where(F.col("ov") > 0)
    return parts.groupBy("id", "month").agg(
        F.sum("ov").cast("long").alias("covered_ms"),
        (F.sum(F.col("balance").cast("double") * F.col("ov")) / F.sum("ov")).alias("avg_balance"),
    )


def balance_trend_points(spark: SparkSession, root: str) -> DataFrame:
    """Month-end balances of 2024 per savings object: ``id, m, balance``."""
    versions = timed_versions(savings_account_history(spark, root))
    return _month_ends_2024(versions).where(F.col("balance").isNotNull()).select("id", "m", "balance")


def balance_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line through each object's month-end balances (x = month 1..12).

    ``r2`` is null where all balances are equal.
    """
    y, x = F.col("balance").cast("double"), F.col("m").cast("double")
    fit = balance_trend_points(spark, root).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_points"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
        F.when(F.min(y) != F.max(y), F.regr_r2(y, x)).alias("r2"))
    return fit.where(F.col("n_points") >= 2)


# --- changes between consecutive versions -------------------------------------

def _with_previous(versions: DataFrame, cols: list[str]) -> DataFrame:
    return ordered_scan(versions, keys=["id"], order=["tsb"], lag={f"prev_{c}": c for c in cols})


def interest_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    v = _with_previous(timed_versions(savings_account_history(spark, root)), ["interest_rate_percent"])
    changed = (F.col("interest_rate_percent").isNotNull() & F.col("prev_interest_rate_percent").isNotNull()
               & (F.col("interest_rate_percent") != F.col("prev_interest_rate_percent")))
    return v.where(changed).select("id", F.col("tsb").alias("ts"), "savings_account_id",
                                   F.col("prev_interest_rate_percent").alias("old_rate"),
                                   F.col("interest_rate_percent").alias("new_rate"))


def account_link_changes(spark: SparkSession, root: str) -> DataFrame:
    v = _with_previous(timed_versions(account_history(spark, root)), ["card_id", "savings_account_id"])
    out = None
    for link, col in (("card", "card_id"), ("savings_account", "savings_account_id")):
        prev = F.col(f"prev_{col}")
        changed = F.col(col).isNotNull() & (prev.isNull() | (prev != F.col(col)))
        part = v.where(changed).select("id", F.col("tsb").alias("ts"), F.lit(link).alias("link"), "account_id",
                                       prev.alias("old_id"), F.col(col).alias("new_id"))
        out = part if out is None else out.unionByName(part)
    return out


def card_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    v = timed_versions(card_history(spark, root)).withColumn("nstatus", normalized_status("status"))
    v = _with_previous(v, ["nstatus"])
    t = v.where(F.col("nstatus").isNotNull() & F.col("prev_nstatus").isNotNull()
                & (F.col("nstatus") != F.col("prev_nstatus")))
    return t.groupBy(F.col("prev_nstatus").alias("from_status"), F.col("nstatus").alias("to_status")).agg(
        F.count(F.lit(1)).alias("n_transitions"), F.countDistinct("id").alias("n_cards"))


def card_status_durations(spark: SparkSession, root: str, cutoff: int = END_2024_MS) -> DataFrame:
    v = timed_versions(card_history(spark, root)).where(
        (F.col("tsb") <= F.lit(cutoff)) & F.col("status").isNotNull())
    dur = F.least(_capped_end(), F.lit(cutoff)) - F.col("tsb") + F.lit(1)
    return v.groupBy("id", normalized_status("status").alias("status")).agg(
        F.sum(dur).cast("long").alias("duration_ms"), F.count(F.lit(1)).alias("n_versions"))


def card_over_limit_periods(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive versions whose debt exceeds the limit.

    A run starts at an over-limit version whose predecessor is not over the
    limit; a running count of starts numbers the runs (gaps and islands).
    """
    v = timed_versions(card_history(spark, root))
    over = F.coalesce(F.col("credit_used") > F.col("monthly_limit"), F.lit(False))
    v = v.withColumn("__over", over)
    v = ordered_scan(v, keys=["id"], order=["tsb"], lag={"__prev_over": "__over"})
    v = v.withColumn("__start", (F.col("__over") & ~F.coalesce(F.col("__prev_over"), F.lit(False))).cast("long"))
    v = ordered_scan(v, keys=["id"], order=["tsb"], cumsum={"__run": "__start"})
    runs = v.where(F.col("__over")).groupBy("id", "__run").agg(
        F.min("tsb").alias("from_ts"),
        F.min_by("card_id", "tsb").alias("card_id"),
        F.max("tse").alias("to_ts"),
        F.count(F.lit(1)).alias("n_versions"),
        F.max("credit_used").alias("peak_credit_used"),
    )
    return runs.select("id", "from_ts", "card_id", F.col("to_ts").cast(TSE_TYPE).alias("to_ts"), "n_versions",
                       "peak_credit_used")


def account_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.sources.changelog import read_log
    log = read_log(spark, root, "accounts")
    hist = account_history(spark, root)
    events = log.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min(F.when(F.col("data").isNotNull(), F.col("ts"))).alias("onboarded_ts"),
    )
    tv = timed_versions(hist)
    versions = tv.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(F.when(F.col("card_id").isNotNull() | F.col("savings_account_id").isNotNull(), F.col("tsb")))
        .alias("first_link_ts"),
    )
    cards_all = hist.groupBy("id").agg(F.countDistinct("card_id").alias("__nc"))
    current = current_state(hist).select("id", "account_id")
    out = events.join(versions, "id", "left").join(cards_all, "id", "left").join(current, "id", "left")
    return out.select(
        "id", "account_id", "onboarded_ts", "first_link_ts",
        (F.col("first_link_ts") - F.col("onboarded_ts")).alias("link_latency_ms"),
        "n_events",
        F.coalesce(F.col("n_versions"), F.lit(0)).alias("n_versions"),
        F.coalesce(F.col("__nc"), F.lit(0)).alias("n_cards_linked"),
    )


def _month_number(ms: Column) -> Column:
    """Months since January of year 0."""
    day = ms_to_date(ms)
    return F.year(day) * 12 + F.month(day) - 1


def month_end_restatements(spark: SparkSession, root: str, last_month: dt.date | None = None) -> DataFrame:
    """Month-end balances that rows arriving after the month's end have changed.

    A row counts for every month end from its event's month on, and for the
    balance as reported from its arrival's month on.  So each savings account
    needs one state per month in which something was added, and a running
    maximum over those gives all month ends at once.  The last month is that of
    the latest event unless given.
    """
    log = read_log(spark, root, "savings_accounts")
    balance = next(f for f in payload_fields(log.schema) if f.name == "balance").event_value("data", "set")
    events = log.select("id", "ts", _month_number(F.col("ts")).alias("event_month"),
                        _month_number(ts_to_ms("arrived_at")).alias("arrival_month"), balance.alias("balance"))
    if last_month is None:
        last = events.agg(F.max("event_month")).first()[0]
    else:
        last = last_month.year * 12 + last_month.month - 1
    first = F.coalesce("event_month", F.lit(0))  # events without time come before all others
    states = []
    for name, month in (("restated", first), ("reported", F.greatest(first, F.col("arrival_month")))):
        states.append(events.select("id", F.lit(name).alias("kind"), month.alias("month"), "ts", "balance"))
    of = lambda kind, value: F.max(F.when(F.col("kind") == kind, value))
    latest = F.when(F.col("balance").isNotNull(), F.struct("ts", "balance"))
    kinds = ("restated", "reported")
    added = states[0].unionByName(states[1]).where(F.col("month") <= F.lit(last)).groupBy("id", "month").agg(
        *[of(k, latest).alias(k) for k in kinds], *[of(k, F.col("ts").isNotNull()).alias(f"{k}_timed") for k in kinds])
    by_month = Window.partitionBy("id").orderBy("month")
    so_far = lambda c: F.max(c).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.lead("month").over(by_month) - 1, F.lit(last))
    known = added.select("id", "month", until.alias("until"), *[
        F.when(so_far(f"{k}_timed"), so_far(k)["balance"]).alias(f"{k}_balance") for k in kinds])
    changed = known.where(~F.col("restated_balance").eqNullSafe(F.col("reported_balance")))
    months = changed.withColumn("month", F.explode(F.sequence("month", "until")))
    amount = lambda c: F.coalesce(c, F.lit(0))
    return months.select(
        "id", F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        "reported_balance", "restated_balance",
        (amount("restated_balance") - amount("reported_balance")).alias("correction"))
