"""Change logs written anew: rolled over at a closing date, or without personal data.

Written logs have the schema of the logs that they replace.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.payload import payload_fields
from tidemark.operators.history import entity_history, state_as_of
from tidemark.session import new_work_dir
from tidemark.sources.changelog import BANK_ENTITIES, log_path, read_log

PERSONAL = ("id", "account_id", "card_id", "savings_account_id", "card_number", "name", "address", "phone_number", "email")
MID_2024 = 1719792000000


def event_values(logs: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """The events of all logs in one table: ``entity, id, ts``, ``keep`` and every payload field.

    A field holds the patch's value when it is non-null, else the image's;
    fields that an entity lacks are null.
    """
    fields = {e: {f.name: f for f in payload_fields(log.schema, entity=e)} for e, log in logs.items()}
    columns = {name: f.dtype for by_name in fields.values() for name, f in by_name.items()}
    parts = [log.select(F.lit(e).alias("entity"), "id", "ts", *keep, *[
        (fields[e][c].event_value("data", "set") if c in fields[e] else F.lit(None)).cast(t).alias(c)
        for c, t in columns.items()]) for e, log in logs.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def json_changelog_scan(logs: dict[str, DataFrame]) -> DataFrame:
    """The events of logs read from JSON files."""
    return event_values(logs)


def _rolled(log: DataFrame, entity: str, cut: int) -> DataFrame:
    images = state_as_of(entity_history(log, entity=entity), cut - 1)
    replaced = F.coalesce(F.col("ts") < cut, F.lit(True))
    kept = log.where(~replaced).unionByName(log.where(replaced).join(images.select("id"), "id", "left_anti").select(log.columns))
    base, patch = (log.schema[p].dataType for p in ("data", "set"))
    only_patch = set(patch.fieldNames()) - set(base.fieldNames())
    value = lambda f, held: (F.col(f.name) if held else F.lit(None)).cast(f.dataType).alias(f.name)
    rows = images.select(
        "id", F.col("tsb").alias("ts"), F.struct(*[value(f, True) for f in base]).alias("data"),
        F.struct(*[value(f, f.name in only_patch) for f in patch]).alias("set"),
        F.timestamp_millis(F.lit(cut)).alias("arrived_at"))
    return kept.withColumn("is_image", F.lit(False)).unionByName(rows.withColumn("is_image", F.lit(True)))


def changelog_rollover(spark: SparkSession, root: str, cut: int = MID_2024, out_dir: str | None = None) -> DataFrame:
    """Replace each object's events before ``cut`` by one image of its state then.

    From ``cut`` on, histories of the rolled logs equal those of the original
    ones.  An image counts as arrived at ``cut``.  The returned events say
    whether they are images; the written logs don't.
    """
    out, flagged, logs = out_dir or new_work_dir(spark, "rollover"), new_work_dir(spark, "rollover-rows"), {}
    for e in BANK_ENTITIES:
        _rolled(read_log(spark, root, e), e, cut).write.parquet(log_path(flagged, e))
        logs[e] = spark.read.parquet(log_path(flagged, e))
        logs[e].drop("is_image").write.parquet(log_path(out, e))
    return event_values(logs, keep=("is_image",))


def keyed_token(value: Column, column: str, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, apart for each column name; null stays null."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(inner, F.lit(f"{column}:".encode()), value.cast("binary"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(message, 256))), 256)


def pseudonymised_log_export(spark: SparkSession, root: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the logs with tokens for ids, keys and contact data.

    Equal values of a column have equal tokens in all logs, so the exported logs
    join as before.  One secret always gives the same tokens; without a given
    one, a new secret is drawn that nobody keeps.
    """
    secret, out, logs = secret or secrets.token_hex(32), out_dir or new_work_dir(spark, "pseudonymised"), {}

    def masked(log: DataFrame, payload: str) -> Column:
        fields = [keyed_token(F.col(payload)[f.name], f.name, secret).alias(f.name) if f.name in PERSONAL
                  else F.col(payload)[f.name].alias(f.name) for f in log.schema[payload].dataType]
        return F.when(F.col(payload).isNotNull(), F.struct(*fields)).alias(payload)

    for e in BANK_ENTITIES:
        log = read_log(spark, root, e)
        log.select(keyed_token(F.col("id"), "id", secret).alias("id"), "ts", masked(log, "data"), masked(log, "set"),
                   "arrived_at").write.parquet(log_path(out, e))
        logs[e] = read_log(spark, out, e)
    return event_values(logs, keep=("arrived_at",))
