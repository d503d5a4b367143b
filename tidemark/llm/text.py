"""Column expressions on texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]+"


def whole_text(text: str = "text") -> Column:
    """The text, a null one being empty."""
    return F.coalesce(F.col(text), F.lit(""))


def split_words(text: Column, between: str = BLANK) -> Column:
    """The non-empty strings between matches of ``between``."""
    return F.array_remove(F.split(text, between), "")
