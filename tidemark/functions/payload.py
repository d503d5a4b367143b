"""Reconciling the two payload structs of a change log into one sparse row.

The initial image (``data``) and the patch (``set``) may carry different
fields.  A field present in both takes the patch's value when it is non-null.
Fields are matched by name; numeric types widen (integers to the widest
integer, integer with floating point to double); any other type conflict is an
error naming the field.  History columns list the image's fields in declared
order, then the fields found only in the patch, in the patch's order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESERVED = ("id", "ts", "tsb", "tse")

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


@dataclass(frozen=True)
class PayloadField:
    name: str
    dtype: T.DataType
    in_base: bool
    in_patch: bool

    def event_value(self, base: str, patch: str) -> Column:
        """This event's value of the field: the patch wins when non-null."""
        parts = []
        if self.in_patch:
            parts.append(F.col(patch).getField(self.name).cast(self.dtype))
        if self.in_base:
            parts.append(F.col(base).getField(self.name).cast(self.dtype))
        return parts[0] if len(parts) == 1 else F.coalesce(*parts)


def widen(name: str, a: T.DataType, b: T.DataType) -> T.DataType:
    """Common type of a field seen with two types, or an error naming the field."""
    if a == b:
        return a
    if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
        return T.LongType()
    numeric = _INTEGRAL + _FRACTIONAL
    if isinstance(a, numeric) and isinstance(b, numeric):
        return T.DoubleType()
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    raise TypeError(f"payload field '{name}' has types {a.simpleString()} and {b.simpleString()} that do not widen")


def _struct_fields(schema: T.StructType, payload: str) -> list[T.StructField]:
    if payload not in schema.fieldNames():
        return []  # a log without this payload contributes no fields
    dtype = schema[payload].dataType
    if isinstance(dtype, T.NullType):
        return []
    if not isinstance(dtype, T.StructType):
        raise TypeError(f"payload '{payload}' is {dtype.simpleString()}, not a struct")
    return list(dtype.fields)


def payload_fields(schema: T.StructType, base: str = "data", patch: str = "set", entity: str | None = None) -> list[PayloadField]:
    """Ordered attribute fields of a log's history."""
    base_fields = _struct_fields(schema, base)
    patch_fields = _struct_fields(schema, patch)
    patch_by_name = {f.name: f for f in patch_fields}
    base_names = {f.name for f in base_fields}
    out: list[PayloadField] = []
    try:
        for f in base_fields:
            other = patch_by_name.get(f.name)
            dtype = widen(f.name, f.dataType, other.dataType) if other is not None else f.dataType
            out.append(PayloadField(f.name, dtype, True, other is not None))
        for f in patch_fields:
            if f.name not in base_names:
                out.append(PayloadField(f.name, f.dataType, False, True))
    except TypeError as exc:
        if entity:
            raise TypeError(f"entity '{entity}': {exc}") from exc
        raise
    for f in out:
        if f.name in RESERVED:
            raise ValueError(f"payload field '{f.name}' clashes with a history column" + (f" in entity '{entity}'" if entity else ""))
    return out
