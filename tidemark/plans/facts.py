"""The ledger as a fact table: each movement with the account version and the object behind it.

The ledger compares consecutive balances of an account, so a switch to another card
or savings account looks like a movement.  The facts tell the two apart, and name
the version by which they join the account dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ms_to_date
from tidemark.operators.history import timed_versions
from tidemark.operators.linked import joined_at_changes
from tidemark.operators.movements import CARD_DEBT, SAVINGS_BALANCE, transaction_deltas
from tidemark.operators.scan import ordered_scan
from tidemark.plans.bank import MOVEMENT_COLUMNS, bank_links, counted_histories
from tidemark.session import new_work_dir, stored

OBJECT_COLUMNS = {CARD_DEBT: "card_entity_id", SAVINGS_BALANCE: "savings_entity_id"}


def ledger_facts(accounts: DataFrame, cards: DataFrame, savings: DataFrame, most_rows: int | None = None) -> DataFrame:
    """``account_id, ts, day, transaction, amount, id, account_version, object_id, is_switch``.

    Without the further columns these are exactly the ledger's rows.  ``account_version``
    numbers the versions of the account object ``id`` from 1; ``is_switch`` marks
    differences between two objects, which are no movements of money.
    """
    numbered = ordered_scan(timed_versions(accounts).withColumn("_one", F.lit(1)), ["id"], ["tsb"],
                            cumsum={"account_version": "_one"}, most_rows=most_rows)
    joined = joined_at_changes(numbered, ["id", "account_id", "account_version"], bank_links(cards, savings), most_rows=most_rows)
    deltas = transaction_deltas(joined, most_rows=most_rows, keep=["id", "account_version", *OBJECT_COLUMNS.values()],
                                previous={f"_last_{c}": c for c in OBJECT_COLUMNS.values()})
    movements = F.array(*[
        F.struct(F.lit(m.label).alias("transaction"), F.col(m.delta).alias("amount"), F.col(c).alias("object_id"),
                 (~F.col(c).eqNullSafe(F.col(f"_last_{c}"))).alias("is_switch")) for m, c in OBJECT_COLUMNS.items()])
    facts = deltas.select("account_id", "ts", "id", F.col("account_version").cast("int"), F.inline(movements)).where("amount <> 0")
    return facts.select("account_id", "ts", ms_to_date("ts").alias("day"), "transaction", "amount", "id", "account_version",
                        "object_id", "is_switch")


def ledger_fact_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the facts of the logs under ``root`` by day, and return them as stored."""
    path = out_dir or new_work_dir(spark, "ledger-facts")
    facts = stored(ledger_facts(*counted_histories(spark, root, MOVEMENT_COLUMNS)), "facts")  # ranges are sampled before they are written
    # ranges of (day, ts) keep a day's rows in few, ordered files however many rows it has
    facts.repartitionByRange("day", "ts").sortWithinPartitions("day", "ts").write.partitionBy("day").parquet(path)
    return spark.read.schema(facts.schema).parquet(path).select(facts.columns)
