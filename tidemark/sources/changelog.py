"""Change-log sources: declared schemas of the bank's logs and their readers.

A change log holds one row per event about one object: ``id`` names the
object, ``ts`` is the event time in epoch milliseconds, ``data`` is a full or
partial initial image and ``set`` a patch.  A null field means "not sent".
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(), "timestamp": T.TimestampType()}


def _fields(spec: str) -> T.StructType:
    """``name: type, ...`` with simple types, parsed without a session."""
    out = []
    for part in spec.split(","):
        name, dtype = (x.strip() for x in part.split(":"))
        out.append(T.StructField(name, _TYPES[dtype.lower()], True))
    return T.StructType(out)


def _log_schema(data: str, patch: str) -> T.StructType:
    return T.StructType([
        T.StructField("id", T.StringType(), True),
        T.StructField("ts", T.LongType(), True),
        T.StructField("data", _fields(data), True),
        T.StructField("set", _fields(patch), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ])


@dataclass(frozen=True)
class EntitySpec:
    """One change log: its table name, declared schema and business key.

    ``business_key`` is the payload field other logs use to link to this
    object (``card_id`` for cards); ``links`` maps link fields of this entity to
    the entity they point at.
    """

    name: str
    schema: T.StructType
    business_key: str
    links: dict[str, str] = field(default_factory=dict)

    @property
    def data_fields(self) -> list[T.StructField]:
        return list(self.schema["data"].dataType.fields)

    @property
    def set_fields(self) -> list[T.StructField]:
        return list(self.schema["set"].dataType.fields)


ACCOUNTS = EntitySpec(
    name="accounts",
    schema=_log_schema(
        "account_id: STRING, name: STRING, address: STRING, phone_number: STRING, email: STRING",
        "name: STRING, address: STRING, phone_number: STRING, email: STRING, card_id: STRING, "
        "savings_account_id: STRING",
    ),
    business_key="account_id",
    links={"card_id": "cards", "savings_account_id": "savings_accounts"},
)

CARDS = EntitySpec(
    name="cards",
    schema=_log_schema(
        "card_id: STRING, card_number: STRING, monthly_limit: BIGINT, status: STRING, credit_used: BIGINT",
        "monthly_limit: BIGINT, status: STRING, credit_used: BIGINT",
    ),
    business_key="card_id",
)

SAVINGS_ACCOUNTS = EntitySpec(
    name="savings_accounts",
    schema=_log_schema(
        "savings_account_id: STRING, status: STRING, interest_rate_percent: DOUBLE, balance: BIGINT",
        "status: STRING, interest_rate_percent: DOUBLE, balance: BIGINT",
    ),
    business_key="savings_account_id",
)

BANK_ENTITIES: dict[str, EntitySpec] = {e.name: e for e in (ACCOUNTS, CARDS, SAVINGS_ACCOUNTS)}


def log_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{entity}.parquet"


def read_log(spark: SparkSession, root: str, entity: str, declared: bool = True) -> DataFrame:
    """Read one change log stored as Parquet under ``root``.

    With ``declared=True`` the entity's declared schema is applied, so a file
    whose columns drift is read with the expected types (unknown columns are
    dropped, missing ones are null).  A missing log raises an error naming it.
    """
    path = log_path(root, entity)
    spec = BANK_ENTITIES.get(entity)
    reader = spark.read
    if declared and spec is not None:
        reader = reader.schema(spec.schema)
    try:
        return reader.parquet(path)
    except Exception as exc:  # the reader reports a bare path; name the entity
        raise FileNotFoundError(f"change log '{entity}' cannot be read from {path}: {exc}") from exc
