"""Column expressions shared by the jobs: time conversions and text normalisation."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# End of the last version of an object: 10^22 - 1, a decimal(22,0) value that
# no epoch-millisecond time reaches.
OPEN_END = Decimal("9999999999999999999999")
TSE_TYPE = T.DecimalType(22, 0)
DAY_MS = 86_400_000


def open_end() -> Column:
    return F.lit(OPEN_END).cast(TSE_TYPE)


def ms_to_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time, independent of the session time zone."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(c / F.lit(DAY_MS)).cast("int"))


def ms_to_month(ms: Column | str) -> Column:
    """First day of the UTC month of an epoch-millisecond time."""
    return F.trunc(ms_to_date(ms), "month")


def date_to_ms(d: Column) -> Column:
    """Epoch milliseconds of the UTC midnight starting date ``d``."""
    return F.unix_date(d).cast("long") * F.lit(DAY_MS)


def ts_to_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (microseconds divided by 1000, rounded down)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(1000)).cast("long")


def trimmed(c: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.btrim(c, F.lit(" \t\n\r\f\v\u0085\u00a0\u2028\u2029\u3000"))


def normalized_status(c: Column | str) -> Column:
    """Status text trimmed of surrounding white space and upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(trimmed(col))


def email_key(c: Column | str) -> Column:
    """Email trimmed and lower-cased; null when nothing remains."""
    col = F.col(c) if isinstance(c, str) else c
    v = F.lower(trimmed(col))
    return F.when(F.length(v) > 0, v)


def phone_key(c: Column | str) -> Column:
    """Last ten digits of a phone number after removing non-digits; null when fewer remain."""
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(col, r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
