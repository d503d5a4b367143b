"""Benchmark passages in documents, found by one Aho-Corasick automaton.

Texts are normalised to words: runs of digits, letters and any character beyond
ASCII, with A-Z in lower case.  Every ``window`` consecutive words of a test item
are one pattern; an item of fewer words is one pattern as a whole.  The automaton
reads a document once, one symbol a word, and reports every pattern that occurs.
What it finds is returned as places in the original text.

The patterns of a benchmark reach the workers as a broadcast of at most
``PATTERNS_PER_PASS``.  A larger benchmark is dealt to several passes over the
documents, each of which adds to what the last one found.

Defined cases: a null or empty text has no words; a null or empty item has no
pattern; an item without id marks words but is not listed; repeated documents are
judged each for itself and repeated items count once; columns besides ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import split_words, whole_text
from tidemark.session import checkpointed

WINDOW_WORDS = 10
# A pattern takes about half a kilobyte of a worker's memory, and their words a symbol each.
PATTERNS_PER_PASS = 100_000

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The same rule for the bytes of a UTF-8 text: all bytes beyond ASCII belong to words.
_NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_OTHER = "\0"

_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_RUNS_SQL = "array<struct<start:int,end:int>>"


def item_patterns(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct ``(pattern, item_id)``: the word windows of test items, with item ids as text."""
    words = split_words(F.translate(whole_text(), _UPPER, _LOWER), _BETWEEN)
    cut = items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window, F.lit(0))
    starts = cut.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    return starts.select(F.array_join(F.slice("words", F.col("at") + 1, window), " ").alias("pattern"), "item_id").distinct()


@lru_cache(maxsize=1)
def _automaton(patterns: tuple[tuple[str, str | None], ...]) -> tuple[dict[bytes, str], ahocorasick.Automaton]:
    """A symbol for each word of the patterns, and the automaton over these symbols."""
    symbols: dict[bytes, str] = {}
    items: dict[str, tuple[int, set[str]]] = {}
    for pattern, item in patterns:
        words = pattern.encode().split()
        # symbols lie beyond the surrogates, which texts cannot hold
        key = "".join([symbols.setdefault(w, chr(0xE000 + len(symbols))) for w in words])
        items.setdefault(key, (len(words), set()))[1].update([] if item is None else [item])
    automaton = ahocorasick.Automaton()
    for key, found in items.items():
        automaton.add_word(key, found)
    automaton.make_automaton()
    return symbols, automaton


def _joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching runs of words made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _places(text: bytes, normal: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words as code points of the original text, end exclusive."""
    inside = np.frombuffer(normal, np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    before = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
    return [(int(before[edges[2 * a]]), int(before[edges[2 * b - 1]])) for a, b in runs]


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  patterns_per_pass: int = PATTERNS_PER_PASS) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items, spans``.

    ``n_hit`` counts the words inside any occurrence, ``items`` lists the ids of
    the items found, in text order, and ``spans`` gives the marked passages as
    code points of the text, end exclusive.
    """
    patterns = checkpointed(item_patterns(items, window))
    passes = max(1, -(-patterns.count() // patterns_per_pass))
    dealt = patterns.withColumn("_pass", F.pmod(F.xxhash64("pattern"), F.lit(passes)))
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.array().cast(_RUNS_SQL).alias("runs"),
                       F.array().cast("array<string>").alias("items"))
    for number in range(passes):
        # sized by the deal above
        chosen = tuple(tuple(r) for r in dealt.where(F.col("_pass") == number).drop("_pass").collect())
        rows = _scan(rows, chosen, last=number == passes - 1)
        if number < passes - 1:
            rows = checkpointed(rows)
    return rows


def _scan(rows: DataFrame, patterns: tuple, last: bool) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(patterns)
    names = ["doc_id", "n_words", "n_hit", "items", "spans"] if last else ["doc_id", "text", "runs", "items"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, automaton = _automaton(shared.value)
        symbol, ready = symbols.get, len(automaton) > 0
        for batch in batches:
            texts, counts, runs, items, spans = batch.column("text").cast(pa.binary()), [], [], [], []
            earlier = zip(batch.column("runs").to_pylist(), batch.column("items").to_pylist())
            for text, (old_runs, old_items) in zip(texts, earlier):
                text = text.as_py() or b""
                normal = text.translate(_NORMAL)
                words = normal.split()
                found, ids = [(r["start"], r["end"]) for r in old_runs], set(old_items)
                if ready and words:
                    for at, (length, its_items) in automaton.iter("".join([symbol(w, _OTHER) for w in words])):
                        found.append((at + 1 - length, at + 1))
                        ids |= its_items
                found = _joined(found)
                counts.append(len(words))
                runs.append(found)
                items.append(sorted(ids))
                spans.append(_places(text, normal, found) if last and found else [])
            as_runs = lambda lists: pa.array([[{"start": a, "end": b} for a, b in r] for r in lists], _RUNS)
            ids = pa.array(items, pa.list_(pa.string()))
            if last:
                hit = [sum(b - a for a, b in r) for r in runs]
                columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hit, pa.int64()), ids, as_runs(spans)]
            else:
                columns = [batch.column("doc_id"), batch.column("text"), as_runs(runs), ids]
            yield pa.RecordBatch.from_arrays(columns, names)

    types = {"doc_id": "long", "n_words": "long", "n_hit": "long", "text": "string", "items": "array<string>",
             "runs": _RUNS_SQL, "spans": _RUNS_SQL}
    return rows.mapInArrow(scan, ", ".join(f"{n} {types[n]}" for n in names))
