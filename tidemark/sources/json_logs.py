"""Change logs kept as directories of multi-line JSON files, one directory per entity.

A file holds one event object or an array of them.  Files are parsed as VARIANT
values, so a number keeps the form in which it was written: ``1500.0`` is a whole
number, while text in a numeric field is not a number at all.

Defined cases: absent keys are null; keys without a declared or inferred field are
ignored; an empty file or array has no event; a file that holds anything else
gives one row whose columns are all null, so that it is seen.  Files over 16 MiB,
which may not fit one VARIANT value, are read event by event instead.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.payload import widen
from tidemark.sources.changelog import BANK_ENTITIES

_INTEGERS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_PAYLOADS = ("data", "set")
_EVENT_SCHEMA = "id variant, ts variant, data map<string,variant>, set map<string,variant>"
LARGE_FILE = 16 << 20


def _kind(value: Column) -> Column:
    """``bigint``, ``double`` or ``string`` (anything but numbers); null for a null."""
    kind = F.schema_of_variant(value)
    fraction = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    return F.when(value.isNull() | F.is_variant_null(value), None).when(kind.isin(*_INTEGERS), "bigint").when(
        fraction, "double").otherwise("string")


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.try_variant_get(value, "$", "string")
    is_number = _kind(value) != "string"
    if isinstance(dtype, T.DoubleType):
        return F.when(is_number, F.try_variant_get(value, "$", "double"))
    exact = F.try_variant_get(value, "$", "decimal(38,18)")
    return F.when(is_number & (exact % 1 == 0), exact.try_cast("bigint"))


def _events(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """``id`` and ``ts`` as written and the payloads as maps, one row per event."""
    path = f"{root.rstrip('/')}/{entity}"
    reader = spark.read.option("recursiveFileLookup", True)
    try:
        files = reader.text(path, wholetext=True).where(F.col("_metadata.file_size") <= LARGE_FILE)
    except AnalysisException as exc:
        raise FileNotFoundError(f"change log '{entity}' cannot be read from {path}: {exc}") from exc
    large = reader.schema(_EVENT_SCHEMA).json(path, multiLine=True).where(F.col("_metadata.file_size") > LARGE_FILE)
    parsed = files.where(F.btrim("value", F.lit(" \t\r\n")) != "").select(F.try_parse_json("value").alias("file"))
    kind = F.schema_of_variant("file")
    found = parsed.select(F.when(kind.startswith("OBJECT"), F.array("file")).when(
        kind.startswith("ARRAY"), F.try_variant_get("file", "$", "array<variant>")).alias("events"))
    is_object = lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))
    sound = found.select(F.when(F.forall("events", is_object), F.col("events")).alias("events"))
    rows = sound.where(F.col("events").isNull() | (F.size("events") > 0)).select(F.explode_outer("events").alias("event"))
    return rows.select(*[F.try_variant_get("event", f"$.{k}", "variant").alias(k) for k in ("id", "ts")],
                       *[F.try_variant_get("event", f"$.{p}", "map<string,variant>").alias(p) for p in _PAYLOADS]).unionByName(large)


def infer_schema(events: DataFrame, entity: str) -> T.StructType:
    """The log's schema from the values of all its files.

    A field is ``bigint`` if all its numbers are written as integers, else
    ``double``.  One that holds both text and numbers is an error.  Only one row
    per payload, field and kind reaches the driver.
    """
    entries = None
    for p in _PAYLOADS:
        part = events.select(F.lit(p).alias("payload"), F.explode(p).alias("field", "value")).select(
            "payload", "field", _kind(F.col("value")).alias("kind"))
        entries = part if entries is None else entries.unionByName(part)
    declared = BANK_ENTITIES[entity].schema
    simple = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}
    types, names = {}, {p: {f.name for f in declared[p].dataType} for p in _PAYLOADS}
    for payload, name, kind in entries.where("kind is not null").distinct().collect():
        names[payload].add(name)
        try:
            types[name] = widen(name, types.get(name, simple[kind]), simple[kind])
        except TypeError as exc:
            raise TypeError(f"entity '{entity}': {exc}") from exc

    def payload_type(payload: str) -> T.StructType:
        known = declared[payload].dataType
        further = sorted(names[payload] - set(known.fieldNames()))
        return T.StructType([T.StructField(f.name, types.get(f.name, f.dataType)) for f in known]
                            + [T.StructField(n, types[n]) for n in further])

    return T.StructType([T.StructField(f.name, payload_type(f.name) if f.name in _PAYLOADS else f.dataType) for f in declared])


def read_json_log(spark: SparkSession, root: str, entity: str, infer: bool = False) -> DataFrame:
    """One entity's log with its declared schema, or with the one its files show.

    The files carry no arrival time, so ``arrived_at`` is null.
    """
    events = _events(spark, root, entity)
    schema = infer_schema(events, entity) if infer else BANK_ENTITIES[entity].schema

    def payload(name: str) -> Column:
        fields = [_typed(F.col(name)[f.name], f.dataType).alias(f.name) for f in schema[name].dataType]
        return F.when(F.col(name).isNotNull(), F.struct(*fields)).alias(name)

    return events.select(_typed(F.col("id"), T.StringType()).alias("id"), _typed(F.col("ts"), T.LongType()).alias("ts"),
                         *[payload(p) for p in _PAYLOADS], F.lit(None).cast("timestamp").alias("arrived_at"))


def load_json_logs(spark: SparkSession, root: str, infer: bool = False) -> dict[str, DataFrame]:
    """All logs below ``root``, each also a temporary view under its entity's name."""
    logs = {e: read_json_log(spark, root, e, infer) for e in BANK_ENTITIES}
    for entity, log in logs.items():
        log.createOrReplaceTempView(entity)
    return logs
