"""Quality rules learned from labelled documents, as ordered Spark conditions.

``text_statistics`` counts what typical junk shows: symbols, repeated lines,
repeated phrases, capitals.  ``learn_rules`` covers the labelled bad documents
one conjunction of thresholds after another: each rule grows condition by
condition on two thirds of the sample, is pruned on the last third, and is kept
only if it is precise there.  ``verdict`` turns the rules into one conditional
expression, so applying them is a projection of the scan.

The rules are fitted on at most ``SAMPLE_ROWS`` labelled documents, those with
the smallest hash of their id; the statistics and verdicts cover every document.

Defined cases: a null or empty text has no words and zero counts; repeated rows
count each for itself; without labels no rule is learned and all documents are
kept.  Further columns stay as they are; statistics replace columns of the same
name.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import BLANK, split_words, whole_text

SAMPLE_ROWS = 10_000
MAX_RULES = 12
MAX_CONDITIONS = 3
MIN_PRECISION = 0.9
MIN_COVERED = 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
RATIOS = ["n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]  # for each 100 words
FEATURES = ["n_words", "chars_a_word", *RATIOS]


class Condition(NamedTuple):
    """``feature >= threshold``, or ``feature < threshold`` if not ``above``."""

    feature: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are sorted by hash, so equal ones are neighbours, and the starts of
    repeated ones are then walked in text order.
    """
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                           i.alias("at"))))
    return F.sort_array(F.coalesce(windows, F.array().cast("array<struct<h:bigint,at:int>>")))


def _covered(windows: Column) -> Column:
    same = lambda w, i: F.coalesce(F.get(windows, i)["h"] == w["h"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter(windows, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["at"]))
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                       lambda a, at: F.struct((a["n"] + F.least(F.lit(3), at - a["last"])).alias("n"), at.alias("last")),
                       lambda a: a["n"])


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with the counts of ``COUNTS`` as long columns."""
    whole = whole_text(text)
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    only = lambda characters: F.length(F.regexp_replace(whole, f"[^{characters}]+", ""))
    parts = docs.withColumns({"_words": split_words(whole), "_lines": lines}).withColumn(
        "_windows", _repeat_words(F.col("_words")))
    return parts.withColumns({c: v.cast("long") for c, v in {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.regexp_replace(whole, BLANK, "")),
        "n_symbols": only("#*$%&|<>"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _covered(F.col("_windows")),
        "n_capitals": only("A-Z"),
        "n_marks": only("!?"),
    }.items()}).drop("_words", "_lines", "_windows")


def _feature(name: str) -> Column:
    words = F.greatest(F.col("n_words"), F.lit(1))
    if name == "n_words":
        return F.col("n_words").cast("double")
    return F.col("word_chars") / words if name == "chars_a_word" else 100 * F.col(name) / words


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[tuple[dict, bool]]:
    """Features of at most ``rows`` labelled documents, each with whether it is bad."""
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .select(F.col("doc_id").alias("_id"), (F.col("quality") == 0).alias("_bad"))
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    found = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")))
    got = found.select("_id", "_bad", *[_feature(f).alias(f"_{f}") for f in FEATURES]).collect()
    return [({f: r[f"_{f}"] for f in FEATURES}, r["_bad"]) for r in sorted(got)]


def _holds(rule: Rule, row: dict) -> bool:
    return all((row[f] >= t) == above for f, above, t in rule)


def _counts(rule: Rule, rows: list) -> tuple[int, int]:
    hit = [bad for row, bad in rows if _holds(rule, row)]
    return sum(hit), len(hit) - sum(hit)


def _best_condition(rows: list) -> Condition | None:
    """The threshold that best separates bad rows: the largest product of the
    bad rows it keeps and its gain in precision over keeping all."""
    n_bad, best, best_gain = sum(bad for _, bad in rows), None, 0.0
    for f in FEATURES:
        ordered = sorted((row[f], bad) for row, bad in rows)
        below = bad_below = 0
        for (value, bad), (after, _) in zip(ordered, ordered[1:]):
            below, bad_below = below + 1, bad_below + bad
            if value == after:
                continue
            for above, kept, kept_bad in ((False, below, bad_below), (True, len(rows) - below, n_bad - bad_below)):
                gain = kept_bad * (kept_bad / kept - n_bad / len(rows))
                if gain > best_gain + 1e-9:
                    best, best_gain = Condition(f, above, (value + after) / 2), gain
    return best


def learn_rules(sample: list[tuple[dict, bool]]) -> list[Rule]:
    """Ordered rules that each mark bad documents, by sequential covering."""
    grow = [r for i, r in enumerate(sample) if i % 3]
    prune = [r for i, r in enumerate(sample) if i % 3 == 0]
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule, left = (), grow
        while len(rule) < MAX_CONDITIONS and any(bad for _, bad in left) and not all(bad for _, bad in left):
            condition = _best_condition(left)
            if condition is None:
                break
            rule, left = (*rule, condition), [r for r in left if _holds((condition,), r[0])]
        if not rule:
            break

        def worth(r: Rule) -> float:
            bad, good = _counts(r, prune)
            return (bad - good) / (bad + good) if bad + good else -1.0

        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth)
        bad, good = _counts(rule, sample)
        held_bad, held_good = _counts(rule, prune)
        if bad < MIN_COVERED or bad < MIN_PRECISION * (bad + good) or held_bad < MIN_PRECISION * (held_bad + held_good):
            break
        rules.append(rule)
        grow, prune, sample = ([r for r in rows if not _holds(rule, r[0])] for rows in (grow, prune, sample))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """False for documents that a rule marks, by the first that holds; else true."""
    keep = None
    for rule in rules:
        condition = F.lit(True)
        for f, above, t in rule:
            condition &= _feature(f) >= t if above else _feature(f) < t
        keep = F.when(condition, False) if keep is None else keep.when(condition, False)
    return F.lit(True) if keep is None else keep.otherwise(True)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with their statistics and ``kept``, the learned verdict."""
    return text_statistics(docs).withColumn("kept", verdict(learn_rules(labelled_sample(docs, labels))))


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the learned rules keep, with their statistics.

    The row number, never negative, ties the filter to the computed statistics:
    Spark would otherwise copy their expressions into it once for every condition.
    """
    judged = judge_documents(docs, labels)
    return judged.withColumn("kept", F.col("kept") & (F.monotonically_increasing_id() >= 0)).where("kept")
