"""Removal of passages that occur more than once in a corpus, by seed and extend.

A window is ``window_words`` consecutive words.  Its anchor is the smallest hash
among its short word runs (winnowing), so equal windows have equal anchors and
consecutive windows mostly share one.  The windows that share an anchor make a
stretch: the anchor extended both ways as far as it rules.

1. Stretches are counted by their anchor and content.  One that occurs again is
   repeated as a whole; this settles nearly all repeated text at once.
2. Where an anchor has several different stretches, they may still agree in
   part, as at the ends of a repeat.  One copy of each is cut into its windows,
   and windows that occur in two stretches are repeated.
3. Every word under a repeated window is removed; so maximal repeats over the
   threshold go in full, wherever they start.

Groups are counted by aggregation only: no pairs are made and no task holds all
occurrences of a passage.

Defined cases: a null or empty text has no words; repeated rows repeat each
other's text; a text without repeats stays as it is, another becomes its kept
words joined by one space.  Further columns stay; ``n_words`` and ``n_removed``
are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_work_dir

WINDOW_WORDS = 35
ANCHOR_WORDS = 8

_BASE = 0x9E3779B97F4A7C15


def _powers(n: int, base: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class WordHashes:
    """Hashes of any run of a text's words, from running sums of a polynomial modulo 2**64."""

    def __init__(self, text: str | None) -> None:
        words = (text or "").encode().split()
        self.n = len(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, self.n)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(self.n, _BASE), dtype=np.uint64)])
        self.back = _powers(self.n + 1, pow(_BASE, -1, 1 << 64))

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        x = (x ^ x >> np.uint64(32)) * np.uint64(_BASE)
        return x ^ x >> np.uint64(29)


def stretches(text: WordHashes, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor hash and content hash of each stretch."""
    n_windows = text.n - window + 1
    if n_windows < 1:
        none = np.empty(0, np.int64)
        return none, none, none, none
    at = np.arange(text.n - anchor + 1)
    seeds = text.runs(at, at + anchor)
    ruling = sliding_window_view(seeds, window - anchor + 1).argmin(axis=1) + at[:n_windows]
    first = np.flatnonzero(np.concatenate([[True], ruling[1:] != ruling[:-1]]))
    n = np.diff(np.append(first, n_windows))
    content = text.runs(first, first + n + window - 1) ^ n.astype(np.uint64)
    return first, n, seeds[ruling[first]].view(np.int64), content.view(np.int64)


def _columns(names: str, *values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names.split())


def marks_by_text(placed: DataFrame, repeated: DataFrame) -> DataFrame:
    """Each text's repeated stretches, once for all rows with equal id and text, which share a key."""
    return placed.join(repeated, "content").groupBy("key").agg(
        F.collect_set(F.struct("first", "n", "nth")).alias("_marks"))


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """The documents without repeated passages, with ``n_words`` before and ``n_removed``."""
    spark = docs.sparkSession
    keyed = docs.drop("n_words", "n_removed").withColumn("_key", F.xxhash64("doc_id", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                found = [stretches(WordHashes(t.as_py()), window_words, anchor_words) for t in part.column("text")]
                keys = np.repeat(part.column("_key").to_numpy(), [len(f[0]) for f in found])
                yield _columns("key first n anchor content", keys, *map(np.concatenate, zip(*found)))

    placed = keyed.select("_key", "text").mapInArrow(cut, "key long, first long, n long, anchor long, content long")

    kinds = placed.groupBy("anchor", "content").agg(F.count("*").alias("seen"), F.min("key").alias("key"))
    path = new_work_dir(spark, "stretches")
    kinds.write.parquet(f"{path}/kinds")
    kinds = spark.read.parquet(f"{path}/kinds")
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    partly = kinds.join(several, "anchor", "left_semi").groupBy("key").agg(
        F.collect_list("content").alias("contents"), F.collect_list(F.col("seen") == 1).alias("once"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text, contents, once in zip(b.column("text"), b.column("contents"), b.column("once")):
                hashes = WordHashes(text.as_py())
                first, n, _, content = stretches(hashes, window_words, anchor_words)
                wanted = dict(zip(contents.as_py(), once.as_py()))
                own = [i for i, c in enumerate(content.tolist()) if c in wanted]
                own = list({content[i]: i for i in own}.values())  # one copy of each
                starts = np.concatenate([np.arange(first[i], first[i] + n[i]) for i in own])
                yield _columns("content nth hash once", np.repeat(content[own], n[own]), starts - np.repeat(first[own], n[own]),
                               hashes.runs(starts, starts + window_words).view(np.int64),
                               np.repeat([wanted[content[i]] for i in own], n[own]))

    (keyed.select("_key", "text").join(partly, F.col("_key") == F.col("key")).select("text", "contents", "once")
     .mapInArrow(windows, "content long, nth long, hash long, once boolean").write.parquet(f"{path}/windows"))
    cut_up = spark.read.parquet(f"{path}/windows")
    shared = cut_up.groupBy("hash").agg(F.count("*").alias("n"), F.max("once").alias("once")).where("n > 1 and once")
    parts = cut_up.where("once").join(shared, "hash", "left_semi").groupBy("content").agg(F.collect_set("nth").alias("nth"))
    repeated = kinds.where("seen > 1").select("content", F.lit(None).cast("array<long>").alias("nth")).unionByName(parts)
    marks = marks_by_text(placed, repeated)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, n_words, n_removed = [], [], []
            for text, marked in zip(b.column("text"), b.column("_marks")):
                text = text.as_py()
                words = (text or "").encode().split()
                edges = np.zeros(len(words) + 1, np.int64)
                for m in marked.as_py() or []:
                    starts = m["first"] + np.array(range(m["n"]) if m["nth"] is None else m["nth"])
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window_words, -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed = int(gone.sum())
                texts.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode() if removed else text)
                n_words.append(len(words))
                n_removed.append(removed)
            rest = [b.column(c) for c in b.schema.names if c not in ("text", "_marks")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                                             [*[c for c in b.schema.names if c not in ("text", "_marks")], "text", "n_words", "n_removed"])

    joined = keyed.join(marks, F.col("_key") == F.col("key"), "left").drop("_key", "key")
    rest = [f for f in keyed.drop("_key").schema if f.name != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + ["text string", "n_words long", "n_removed long"])
    return joined.select(*[f.name for f in rest], "text", "_marks").mapInArrow(keep, schema).select(
        *keyed.drop("_key").columns, "n_words", "n_removed")
