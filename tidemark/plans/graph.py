"""Groups of account objects connected through shared contacts or shared links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import email_key, phone_key
from tidemark.operators.components import connected_components, star_edges
from tidemark.plans.bank import account_history
from tidemark.session import shared_dir


def _components(memberships: DataFrame) -> DataFrame:
    comps = connected_components(star_edges(memberships))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").where(F.col("component_size") >= 2).select(
        F.col("node").alias("id"), F.col("component").alias("component_id"), "component_size")


def shared_contact_components(spark: SparkSession, root: str) -> DataFrame:
    """Accounts linked, directly or through others, by a shared email or phone."""
    shared_dir(spark)
    h = account_history(spark, root)
    emails = h.select(F.col("id").alias("node"), F.concat(F.lit("e:"), email_key("email")).alias("key"))
    phones = h.select(F.col("id").alias("node"), F.concat(F.lit("p:"), phone_key("phone_number")).alias("key"))
    return _components(emails.unionByName(phones))


def shared_link_components(spark: SparkSession, root: str) -> DataFrame:
    """Accounts linked, directly or through others, by the same card or savings key."""
    shared_dir(spark)
    h = account_history(spark, root)
    cards = h.select(F.col("id").alias("node"), F.concat(F.lit("c:"), F.col("card_id")).alias("key"))
    savings = h.select(F.col("id").alias("node"), F.concat(F.lit("s:"), F.col("savings_account_id")).alias("key"))
    return _components(cards.unionByName(savings))
