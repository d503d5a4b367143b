"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

A paragraph is a line with a non-blank character.  Its hash makes a wide vector,
and a text's fingerprint is the sum of its paragraphs' vectors, modulo a power of
two in each lane.  The order of paragraphs therefore doesn't matter, and a
paragraph is inserted or deleted by adding or subtracting its vector, without the
rest of the text.

* Two check lanes take every paragraph, under two hash functions.
* ``LEVELS`` x ``SPREAD`` likeness lanes take the paragraph's distinct short word
  runs, each once: level 0 about half of them, each further level half as many.
  Texts of any length that share a part agree in lanes of the levels that few of
  their other runs reach.  Runs end at words with certain last characters, so an
  edit changes only the runs around it.

A fingerprint is an array: the check lanes, then the likeness lanes that aren't
zero, in order, each as its number and sum in one value.

Defined cases: a null or empty text has the zero vector; equal texts have equal
fingerprints, repeated paragraphs count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import whole_text

LEVELS = 24  # enough for the runs of the longest string
SPREAD = 16
CHECK_BITS = 60
LANE_BITS = 20

_SUM = (1 << LANE_BITS) - 1
# Up to four words, the last of them the first that ends in s, d, y or no letter; longer words than 32 characters are cut.
_RUN = r"[^\x20\x09-\x0D]{1,32}+(?:(?<![sdy\x21-\x40\x5B-\x60\x7B-\x7E])[\x20\x09-\x0D]++[^\x20\x09-\x0D]{1,32}+){0,3}+"


def _low(h: Column, bits: int) -> Column:
    return h.bitwiseAND((1 << bits) - 1)


def _lane_value(h: Column) -> Column:
    """A run's lane, the level by the hash's trailing zeros and a place in it, above its value."""
    low = _low(h, LEVELS - 1).bitwiseOR(1 << LEVELS - 1)
    level = F.bit_count(low.bitwiseXOR(low - 1)) - 1
    place_and_value = _low(F.shiftright(h, LEVELS), LANE_BITS + SPREAD.bit_length() - 1)
    return F.shiftleft(level.cast("long"), LANE_BITS + SPREAD.bit_length() - 1).bitwiseOR(place_and_value)


def _summed(values: Column) -> Column:
    """One value for each lane whose sum isn't zero, in order."""
    same_lane = lambda a, b: F.shiftright(a.bitwiseXOR(b), LANE_BITS) == 0
    lanes = F.aggregate(
        F.sort_array(values), F.struct(F.lit(-1).cast("long").alias("last"), F.array().cast("array<long>").alias("done")),
        lambda a, x: F.when(same_lane(a["last"], x), F.struct(
            (x - _low(x, LANE_BITS) + _low(a["last"] + x, LANE_BITS)).alias("last"), a["done"].alias("done")))
        .otherwise(F.struct(x.alias("last"), F.array_append(a["done"], a["last"]).alias("done"))),
        lambda a: F.array_append(a["done"], a["last"]))
    return F.filter(lanes, lambda x: (x >= 0) & (_low(x, LANE_BITS) != 0))


def _lanes(fp: Column) -> Column:
    return F.slice(fp, 3, LEVELS * SPREAD)


def fingerprint(text: Column) -> Column:
    """The text's vector: two check lanes, then the likeness lanes in use."""
    paragraphs = F.filter(F.split(text, "\n"), lambda p: p.rlike(r"[^\x20\x09-\x0D]"))
    total = lambda value: F.aggregate(
        paragraphs, F.lit(0).cast("long"), lambda s, p: _low(s + _low(value(p), CHECK_BITS), CHECK_BITS))
    runs = F.flatten(F.transform(paragraphs, lambda p: F.array_distinct(F.regexp_extract_all(p, F.lit(_RUN), F.lit(0)))))
    return F.concat(F.array(total(F.xxhash64), total(lambda p: F.xxhash64(F.lit("second"), p))),
                    _summed(F.transform(F.transform(runs, lambda r: F.xxhash64(r)), _lane_value)))


def insert(fp: Column, added: Column) -> Column:
    """The fingerprint of a text with the paragraphs of ``added``'s text as well."""
    return F.concat(F.array(*[_low(fp[i] + added[i], CHECK_BITS) for i in (0, 1)]),
                    _summed(F.concat(_lanes(fp), _lanes(added))))


def delete(fp: Column, removed: Column) -> Column:
    """The fingerprint of a text without the paragraphs of ``removed``'s text."""
    negative = F.transform(_lanes(removed), lambda x: x - 2 * _low(x, LANE_BITS) + (_SUM + 1))
    return F.concat(F.array(*[_low(fp[i] - removed[i], CHECK_BITS) for i in (0, 1)]),
                    _summed(F.concat(_lanes(fp), negative)))


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: about the share of both texts' word runs that they have in common; 1 for equal fingerprints.

    In short texts a lane holds one run, so the share of agreeing lanes tells it.  In
    long ones the lower levels are full and never agree; each halving of the runs
    that differ then lets ``SPREAD`` more lanes agree.
    """
    numbers = lambda fp: F.transform(_lanes(fp), lambda x: F.shiftright(x, LANE_BITS))
    agreeing = F.size(F.array_intersect(_lanes(a), _lanes(b)))
    used = F.size(F.array_union(numbers(a), numbers(b)))
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(
        agreeing / F.greatest(used, F.lit(1)), 1 - F.pow(F.lit(2.0), -agreeing / SPREAD)), F.lit(0.99)))


def to_hex(fp: Column) -> Column:
    """The vector as text: 15 digits for each check lane, 8 for each likeness lane in use."""
    return F.array_join(F.transform(fp, lambda v, i: F.lower(F.lpad(
        F.hex(v), F.when(i < 2, CHECK_BITS // 4).otherwise(8), F.lit("0")))), "")


def with_next(docs: DataFrame, slices: int) -> DataFrame:
    """``doc_id``, ``text`` and its fingerprint ``fp``, and ``next_text`` and ``next_fp``,
    those of the next document by ``doc_id`` (equal ids by text, null ids first);
    after the last comes the first.

    Documents are dealt to slices of the id's range, cut at quantiles, and each
    slice also gets the first document of the slice after it.  So texts move
    once and no task sees more than its slice.
    """
    docs = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    cuts = docs.select(F.percentile_approx("doc_id", [i / slices for i in range(1, slices)] or [0.5], 10_000)).first()[0]
    cuts = sorted(set(cuts or []))
    number = F.when(F.col("doc_id").isNull(), 0).otherwise(
        F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("doc_id")))) if cuts else F.lit(0)
    docs = docs.withColumn("slice", number.cast("int"))

    # the first document of each slice, found by its id alone: one row for a slice
    firsts = docs.groupBy("slice").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("k"), "doc_id")).alias("m"))
    around = Window.orderBy("slice")
    firsts = firsts.select(F.col("m.doc_id").alias("first_id"), F.coalesce(
        F.lag("slice").over(around), F.max("slice").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("to"))
    guests = docs.join(F.broadcast(firsts), F.col("doc_id").eqNullSafe(F.col("first_id"))).groupBy("to", "doc_id").agg(
        F.min("text").alias("text")).select("doc_id", "text", F.col("to").alias("slice"), F.lit(True).alias("guest"))
    in_order = Window.partitionBy("slice").orderBy("guest", "doc_id", "text")
    return docs.withColumn("guest", F.lit(False)).unionByName(guests).withColumn("fp", fingerprint(F.col("text"))).withColumns(
        {f"next_{c}": F.lead(c).over(in_order) for c in ("text", "fp")}).where(~F.col("guest")).select(
        "doc_id", "text", "fp", "next_text", "next_fp")
