"""Histories of objects joined with those of the objects they link to, at their own change points.

An owner's version names a linked object by its business key.  The state of both
only changes where the owner or an object with that key starts a version.  Those
starts are put in one order, and each takes the last state of the other side: an
as-of lookup by union and forward fill.  It needs equality joins only, meets every
event once for each owner that ever linked to its object, and holds for keys of one
object as for keys that several share, since each object fills a lane of its own.

An object's versions travel to its owners in blocks, which name the object, its key
and the owner once.  All of an owner's rows are dealt to one task, where every later
step finds them.  Owners with more rows than a task should hold are sliced by time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.history import timed_versions
from tidemark.operators.scan import DEFAULT_ROWS_PER_SLICE, counted_scan, dealt
from tidemark.session import stored

# Versions of one object that travel together.
ROWS_PER_BLOCK = 1024


class Link(NamedTuple):
    """How owners link to another history: their ``column`` equals its ``key``.

    ``fields`` maps columns of the linked history to columns of the result.
    """

    history: DataFrame
    column: str
    key: str
    fields: list[tuple[str, str]]

    @property
    def carried(self) -> list[str]:
        """Fields that can change from version to version of an object under one key."""
        return [c for c, _ in self.fields if c not in ("id", self.key)]


def _holds(end: Column) -> Column:
    """Whether a state is still valid at ``_ts``; one without an end is until the next takes its place."""
    return end.isNull() | (end >= F.col("_ts"))


def _identity() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("id").cast("string")), F.lit(""))  # null ids are one object


def _sharing(link: Link) -> DataFrame:
    """``_key, _lanes``: the objects that ever had a key."""
    objects = link.history.where(F.col(link.key).isNotNull()).select(F.col(link.key).alias("_key"), _identity().alias("_lane"))
    return objects.distinct().groupBy("_key").agg(F.collect_set("_lane").alias("_lanes"))


def _linked_objects(owners: DataFrame, link: Link) -> DataFrame:
    """``_owner, _link, _lanes, _object``: a row for each object that an owner ever linked to."""
    links = owners.select(F.col("id").alias("_owner"), F.col(link.column).alias("_link")).distinct()
    return links.join(_sharing(link), F.col("_link") == F.col("_key")).drop("_key").withColumn("_object", F.explode("_lanes"))


def _blocks(link: Link, n_rows: int | None) -> DataFrame:
    """``_changed, _its_key, _of``: the timed versions of each object in blocks.

    ``_end`` is null where the object's next version takes over under the same key.
    """
    in_time = Window.partitionBy("_changed").orderBy("_ts")
    place = F.row_number().over(in_time)
    followed = (F.lead("_ts").over(in_time) == F.col("_end") + 1) & (F.lead("_its_key").over(in_time) == F.col("_its_key"))
    end = F.least("tse", F.lit(2**63 - 1)).cast("long")
    versions = timed_versions(link.history).select(
        _identity().alias("_changed"), F.col(link.key).alias("_its_key"), F.col("tsb").alias("_ts"), end.alias("_end"), *link.carried)
    versions = dealt(versions, ["_changed"], n_rows).select(
        "*", place.alias("_place"), F.when(F.coalesce(followed, F.lit(False)), None).otherwise(F.col("_end")).alias("_last"))
    state = F.struct("_ts", F.col("_last").alias("_end"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(link.carried)])
    return versions.withColumn("_block", F.floor(F.col("_place") / ROWS_PER_BLOCK)).groupBy("_changed", "_its_key", "_block").agg(
        F.collect_list(state).alias("_of")).drop("_block")


def _link_rows(owners: DataFrame, link: Link, number: int, with_key_exits: bool, n_rows: int | None) -> DataFrame:
    """The owners' own starts, and the blocks of the objects that they link to."""
    starts = owners.select(F.col("id").alias("_owner"), F.col(link.column).alias("_link"), F.col("tsb").alias("_ts"),
                           F.least("tse", F.lit(2**63 - 1)).cast("long").alias("_start"))
    starts = starts.join(_sharing(link), F.col("_link") == F.col("_key"), "left").drop("_key")
    changes = _blocks(link, n_rows).join(_linked_objects(owners, link), F.col("_changed") == F.col("_object"))
    same_key = F.coalesce(F.col("_its_key") == F.col("_link"), F.lit(False))
    if not with_key_exits:
        changes = changes.where(same_key)
    changes = changes.select("_owner", "_link", "_lanes", "_changed", same_key.alias("_same"), F.col("_of").alias(f"_of{number}"))
    return starts.unionByName(changes, allowMissingColumns=True).withColumn("_number", F.lit(number))


def busy_owners(owners: DataFrame, links: list[Link], most: int) -> DataFrame:
    """``_owner``: those that have, with the objects they link to, more than ``most`` versions."""
    counts = owners.groupBy(F.col("id").alias("_owner")).agg(F.count(F.lit(1)).alias("_n"))
    for link in links:
        sizes = link.history.groupBy(_identity().alias("_changed")).agg(F.count(F.lit(1)).alias("_n"))
        counts = counts.unionByName(_linked_objects(owners, link).join(
            sizes, F.col("_changed") == F.col("_object")).select("_owner", (F.col("_n") * F.size("_lanes")).alias("_n")))
    return counts.where(F.col("_owner").isNotNull()).groupBy("_owner").agg(F.sum("_n").alias("_n")).where(F.col("_n") > most).select("_owner")


def joined_at_changes(owners: DataFrame, owner_fields: list[str], links: list[Link], with_key_exits: bool = False,
                      most_rows: int | None = None, rows_per_slice: int = DEFAULT_ROWS_PER_SLICE) -> DataFrame:
    """Each owner with its linked objects at every instant at which one of them changed.

    Returns ``ts``, ``until``, the owner's fields and those of each link; nulls where no linked
    object is valid, and a row for each combination where several are.  With
    ``with_key_exits`` an object that takes another key gives change points too.
    ``until`` is the last millisecond before the owner's next change point.
    ``most_rows`` is the number of events of all histories, if known, by which owners are dealt
    to tasks; above ``rows_per_slice`` the owners that have more are found and scanned in slices.
    """
    timed = timed_versions(owners)
    if most_rows is not None and most_rows <= rows_per_slice:
        return _joined(timed, owner_fields, links, with_key_exits, None, most_rows)
    busy = stored(busy_owners(timed, links, rows_per_slice), "busy")
    if busy.isEmpty():
        return _joined(timed, owner_fields, links, with_key_exits, None, most_rows)
    is_busy = F.col("id") == F.col("_owner")
    others, busiest = timed.join(busy, is_busy, "left_anti"), timed.join(busy, is_busy, "left_semi")
    theirs, rest = zip(*[_divided(link, busiest, others) for link in links])
    return _joined(others, owner_fields, rest, with_key_exits, None, most_rows).unionByName(
        _joined(busiest, owner_fields, theirs, with_key_exits, rows_per_slice, most_rows))


def _divided(link: Link, busiest: DataFrame, others: DataFrame) -> tuple[Link, Link]:
    """The link with the objects of the busiest owners only, and without those that no other owner links to.

    So each join deals out the versions that it needs, and a hot object stays out of the
    one that keeps an object's versions together.
    """
    theirs = stored(_linked_objects(busiest, link).select("_object").distinct(), "busy-objects")
    keys = link.history.join(theirs, _identity() == F.col("_object"), "left_semi").where(F.col(link.key).isNotNull()).select(
        _identity().alias("_theirs"), F.col(link.key).alias("_key")).distinct()
    shared = others.select(F.col(link.column).alias("_link")).join(keys, F.col("_link") == F.col("_key")).select("_theirs").distinct()
    alone = stored(theirs.join(shared, F.col("_object") == F.col("_theirs"), "left_anti"), "busy-alone")
    part = lambda objects, how: link._replace(history=link.history.join(objects, _identity() == F.col("_object"), how))
    return part(theirs, "left_semi"), part(alone, "left_anti")


def _joined(timed: DataFrame, owner_fields: list[str], links: Sequence[Link], with_key_exits: bool, rows_per_slice: int | None,
            n_rows: int | None) -> DataFrame:
    """The join for owners whose rows fit one task each, or are cut into slices of ``rows_per_slice``."""
    def scan(df: DataFrame, keys: list[str], **what) -> DataFrame:
        if rows_per_slice is None:
            return counted_scan(df, keys, 0, order=["_ts"], **what)
        return counted_scan(df, keys, None, rows_per_slice, order=["_ts"], **what)

    numbers = range(len(links))
    version = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(owner_fields)])
    rows = timed.select(F.col("id").alias("_owner"), F.col("tsb").alias("_ts"), version.alias("_version"), F.lit(-1).alias("_number"))
    for i, link in enumerate(links):
        rows = rows.unionByName(_link_rows(timed, link, i, with_key_exits, n_rows), allowMissingColumns=True)
    if rows_per_slice is None:
        rows = dealt(rows.repartition("_owner"), ["_owner"], n_rows)
    for i in numbers:
        rows = rows.withColumn(f"_of{i}", F.explode_outer(f"_of{i}"))
    # every lane of the link gets the instant, the changed object's the state; one under another key ends the last
    rows = rows.withColumn("_lane", F.explode_outer("_lanes")).select(
        "_owner", "_number", "_link", "_lane", F.coalesce("_ts", *[f"_of{i}._ts" for i in numbers]).alias("_ts"), "_start", "_version",
        *[F.when(F.col("_lane") == F.col("_changed"), F.when(F.col("_number") == i, F.struct(
            F.when(F.col("_same"), F.col(f"_of{i}")).alias("of")))).alias(f"_state{i}") for i in numbers])
    filled = scan(rows, ["_owner", "_number", "_link", "_lane"], peers=True,
                  fill={"_owner_end": "_start", **{f"_now{i}": f"_state{i}" for i in numbers}})
    names = [f"_linked{i}" for i in numbers]
    states = [F.when((F.col("_number") == i) & F.col(f"_now{i}.of").isNotNull() & _holds(F.col(f"_now{i}.of._end")),
                     F.struct("_lane", "_link", F.col(f"_now{i}.of").alias("of"))).alias(n) for i, n in enumerate(names)]
    instants = filled.where((F.col("_number") < 0) | (F.col("_owner_end") >= F.col("_ts"))).select(
        "_owner", "_ts", "_number", "_version", *states).groupBy("_owner", "_ts").agg(
        F.first("_version", ignorenulls=True).alias("_version"),
        *[F.when(F.max(F.col("_number") == i), F.collect_set(n)).alias(n) for i, n in enumerate(names)])
    filled = scan(instants, ["_owner"], fill={f"{c}_now": c for c in ["_version", *names]}, lead={"_next": "_ts"})
    for name in names:  # a state that was carried on may have ended
        valid = F.filter(f"{name}_now", lambda s: _holds(s["of"]["_end"]))
        filled = filled.withColumn(name, F.explode_outer(valid))
    columns = [F.col("_version_now")[f"_{i}"].alias(c) for i, c in enumerate(owner_fields)]
    for name, link in zip(names, links):
        identity = F.when(F.col(name)["_lane"] != "", F.substring(F.col(name)["_lane"], 2, 2**31 - 1)).cast(link.history.schema["id"].dataType)
        known = {"id": identity, link.key: F.col(name)["_link"]} | {
            c: F.col(name)["of"][f"_{i}"] for i, c in enumerate(link.carried)}
        columns += [known[c].alias(out) for c, out in link.fields]
    until = F.coalesce(F.col("_next") - 1, F.lit(2**63 - 1))
    return filled.select(F.col("_ts").alias("ts"), until.alias("until"), *columns)
