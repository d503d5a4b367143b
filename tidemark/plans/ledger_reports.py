"""Reports over the transaction ledger of the per-account timeline.

Aggregations are partial (map-side) so a busy account costs one row per task;
the running total uses ``ordered_scan`` so the busiest account is sliced.
Approximate reports use Spark's bounded-memory sketches: HyperLogLog++ for
distinct counts and the Greenwald-Khanna summary of ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import DAY_MS, email_key, ms_to_date, ms_to_month, trimmed
from tidemark.operators.history import timed_versions
from tidemark.operators.scan import counted_scan, ordered_scan
from tidemark.operators.temporal import interval_join
from tidemark.plans.bank import (
    MOVEMENT_COLUMNS, bank_histories, counted_histories, joined_history_per_account_from, ledger_from_histories, transaction_deltas,
)
from tidemark.session import stored
from tidemark.sources.changelog import read_log

START_2025 = 1735689600000


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger_from_histories(*counted_histories(spark, root, MOVEMENT_COLUMNS))


def monthly_account_statement(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    sav = F.col("transaction") == "savings_account"
    card = F.col("transaction") == "card"
    amt = F.col("amount")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, amt)), F.lit(0)).cast("long")

    return led.groupBy("account_id", ms_to_month("ts").alias("month")).agg(
        total(sav & (amt > 0)).alias("deposits"),
        total(sav & (amt < 0)).alias("withdrawals"),
        total(card & (amt > 0)).alias("repayments"),
        total(card & (amt < 0)).alias("charges"),
        F.count(F.lit(1)).alias("n_movements"),
    )


def daily_transaction_totals(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    amt = F.col("amount")
    return led.groupBy(ms_to_date("ts").alias("day"), "transaction").agg(
        F.count(F.lit(1)).alias("n_movements"),
        F.sum(amt).cast("long").alias("net_amount"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("long").alias("inflow"),
        F.coalesce(F.sum(F.when(amt < 0, amt)), F.lit(0)).cast("long").alias("outflow"),
    )


def top_accounts_by_movements(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Accounts ranked by movement count; ties at the boundary are all kept.

    Ranking runs over one row per account.  The k-th largest count is found
    with a top-k (a per-partition heap) and only accounts reaching it enter
    the single ordered window, so that window holds about ``k`` rows.
    """
    led = ledger(spark, root).where(F.col("account_id").isNotNull())
    per_account = stored(led.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_movements"), F.sum(F.abs("amount")).cast("long").alias("total_abs_amount")), "totals")
    # The k-th largest count is a threshold every kept account reaches; any
    # account with a smaller count has rank > k.  Fetching it is a top-k.
    kth = per_account.select("n_movements").orderBy(F.desc("n_movements")).limit(k).agg(F.min("n_movements")).first()
    if kth is None or kth[0] is None:
        return per_account.select("account_id", "n_movements", "total_abs_amount", F.lit(1).alias("rank")).limit(0)
    candidates = per_account.where(F.col("n_movements") >= F.lit(kth[0]))
    rank = F.rank().over(Window.orderBy(F.desc("n_movements")))
    return candidates.select("account_id", "n_movements", "total_abs_amount", rank.cast("int").alias("rank")).where(
        F.col("rank") <= k)


def ledger_running_totals(spark: SparkSession, root: str) -> DataFrame:
    scanned = counted_scan(ledger(spark, root), ["account_id", "transaction"], None, order=["ts"], cumsum={"running_total": "amount"},
                           peers=True)
    return scanned.select("account_id", "ts", "transaction", "amount", F.col("running_total").cast("long"))


def large_movement_alerts(spark: SparkSession, root: str, threshold: int = 1_000_000) -> DataFrame:
    led = ledger(spark, root)
    return led.where(F.abs("amount") >= F.lit(threshold)).select(
        "account_id", "ts", "transaction", "amount",
        F.when(F.col("amount") > 0, "in").otherwise("out").alias("direction"))


def dormant_accounts(spark: SparkSession, root: str, as_of: int = START_2025, days: int = 90) -> DataFrame:
    accounts, cards, savings, most_rows = counted_histories(spark, root, MOVEMENT_COLUMNS)
    universe = accounts.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    led = ledger_from_histories(accounts, cards, savings, most_rows)
    last = led.where(F.col("ts") < F.lit(as_of)).groupBy("account_id").agg(F.max("ts").alias("last_movement_ts"))
    out = universe.join(last, "account_id", "left")
    return out.where(F.col("last_movement_ts").isNull()
                     | (F.col("last_movement_ts") < F.lit(as_of - days * DAY_MS))).select(
        "account_id", "last_movement_ts")


def monthly_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    led = ledger(spark, root)
    return led.groupBy(ms_to_month("ts").alias("month")).agg(
        F.countDistinct("account_id").alias("n_active_accounts"), F.count(F.lit(1)).alias("n_movements"))


def ledger_balance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """First and last balance and debt per account against its ledger totals."""
    joined = joined_history_per_account_from(*(histories := counted_histories(spark, root, MOVEMENT_COLUMNS)))
    rows = transaction_deltas(joined, most_rows=histories.most_rows, keep=["balance", "credit_used"])
    at = lambda column: F.when(F.col(column).isNotNull(), F.col("ts"))
    total = lambda delta: F.coalesce(F.sum(delta), F.lit(0)).cast("long")
    out = rows.groupBy("account_id").agg(
        F.min_by("balance", at("balance")).alias("first_balance"), F.max_by("balance", at("balance")).alias("last_balance"),
        total("save").alias("savings_total"),
        F.min_by("credit_used", at("credit_used")).alias("first_credit"), F.max_by("credit_used", at("credit_used")).alias("last_credit"),
        total("card").alias("card_total"))
    sav_diff = F.coalesce(F.col("last_balance") - F.col("first_balance"), F.lit(0))
    card_diff = F.coalesce(F.col("first_credit") - F.col("last_credit"), F.lit(0))
    return out.withColumn("balanced", (sav_diff == F.col("savings_total")) & (card_diff == F.col("card_total")))


# --- approximate answers --------------------------------------------------------

def approx_daily_active_accounts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    led = ledger(spark, root).where(F.col("account_id").isNotNull())
    return led.groupBy(ms_to_date("ts").alias("day")).agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("est_active_accounts"))


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    led = ledger(spark, root)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return led.groupBy("transaction").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "transaction", "n", *[F.col("__q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_heavy_hitter_cards(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Card objects holding at least ``share`` of all card events.

    Counting per object is a partial aggregation (one row per object and
    task), so the counts are exact and memory per task is bounded by the
    objects it sees; reported counts therefore meet any error allowance.
    """
    cards = read_log(spark, root, "cards").select("id")
    per_id = cards.groupBy("id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = cards.agg(F.count(F.lit(1)).alias("__n")).withColumn("__one", F.lit(1))
    return per_id.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one").where(
        F.col("est_rows") >= F.col("__n") * F.lit(share)).select("id", "est_rows")


def approx_monthly_distinct_emails(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    log = read_log(spark, root, "accounts").where(F.col("ts").isNotNull())
    email = email_key(F.coalesce(F.col("set.email"), F.col("data.email")))
    return log.select(ms_to_month("ts").alias("month"), email.alias("e")).where(F.col("e").isNotNull()).groupBy(
        "month").agg(F.approx_count_distinct("e", rsd).cast("double").alias("est_distinct_emails"))


def ledger_audit_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of ledger rows.

    Each row draws from a hash of its own values, its position among identical
    rows and the seed, so the sample does not depend on partitioning or task
    retries, and identical rows are still drawn independently.
    """
    led = ledger(spark, root)
    cols = ["account_id", "ts", "transaction", "amount"]
    dup = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    u = (F.abs(F.xxhash64(*cols, "__dup", F.lit(seed))) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return led.withColumn("__dup", dup).where(u < F.lit(fraction)).select(*cols)


def ledger_2024_from(accounts: DataFrame, cards: DataFrame, savings: DataFrame) -> DataFrame:
    return ledger_from_histories(accounts, cards, savings).where(F.col("ts") < F.lit(START_2025))


def timed_account_versions(spark: SparkSession, root: str) -> DataFrame:
    return timed_versions(bank_histories(spark, root)[0])


def contact_change_outflows(spark: SparkSession, root: str, window_ms: int = DAY_MS) -> DataFrame:
    """Changes of an account's email or phone number that money leaving within ``window_ms`` followed."""
    accounts, cards, savings, most_rows = counted_histories(spark, root, [*MOVEMENT_COLUMNS, "email", "phone_number"])
    versions = ordered_scan(timed_versions(accounts).select("id", "tsb", "account_id", "email", "phone_number"),
                            keys=["id"], order=["tsb"], most_rows=most_rows, lag={"__email": "email", "__phone": "phone_number"})
    email = lambda c: F.lower(trimmed(F.col(c)))
    phone = lambda c: F.substring(F.regexp_replace(c, "[^0-9]", ""), -10, 10)
    changes = versions.select(
        "id", F.col("tsb").alias("changed_ts"), "account_id",
        F.coalesce(email("email") != email("__email"), F.lit(False)).alias("email_changed"),
        F.coalesce(phone("phone_number") != phone("__phone"), F.lit(False)).alias("phone_changed"),
    ).where("email_changed or phone_changed").withColumns(
        {"__from": F.col("changed_ts") + 1, "__to": F.col("changed_ts") + window_ms})
    outflows = ledger_from_histories(accounts, cards, savings, most_rows).where("amount < 0").select(
        F.col("account_id").alias("__account"), "ts", "amount")
    return interval_join(outflows, changes, "ts", "__from", "__to", keys=[("__account", "account_id")]).groupBy(
        "id", "changed_ts", "account_id", "email_changed", "phone_changed").agg(
        F.count("*").alias("n_outflows"), F.sum("amount").cast("long").alias("total_outflow"))
