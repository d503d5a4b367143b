"""Licence notices in texts, by a positional index of rare words.

The index holds up to ``RARE`` words of each template with their positions, those
in the fewest templates (of the highest inverse document frequency) first.  A
text's words are looked up, and each posting gives the place where its template
would start.  Places on which a template's postings agree are kept, and it counts
there if its key phrase stands word for word.  The share of all the template's
words found at their relative positions gives the score.

A notice that names a licence may stand without the words around the name, so its
indexed words are those of the key phrase and all must agree.  Of a quoted licence
text, words beyond the key phrase are indexed too, and one of ``RARE`` may differ.

The index is a constant of the plan and its size that of the template list; a
text is scanned in one projection, without a shuffle.

Defined cases: a null or empty text has no words and no labels; texts are
judged each for itself, so repeated rows repeat their result.  Further columns
stay as they are; result columns replace columns of the same name.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import split_words, whole_text

# Everything in ASCII but letters and digits parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """A notice; ``key`` is the part of ``words`` that must stand word for word.
    It holds the version where the label names one.

    No template word holds a "k": the Kelvin sign's lower case is the only
    non-ASCII character that would turn into an ASCII letter of a word.
    """

    label: str
    words: str
    key: str
    quoted: bool = False


RARE = 8
VERSION_2 = ("version 2", "v 2", "v2", "2")  # "2.0" is two words
PHRASES = [
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
]
NOTICES = [
    *[Template("apache-2.0", f"licensed under the apache license {v} 0", f"apache license {v}") for v in VERSION_2],
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms", quoted=True),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy",
             "permission is hereby granted free of charge", quoted=True),
    *[Template("mpl-2.0", f"subject to the terms of the mozilla public license {v} 0", f"mozilla public license {v}")
      for v in VERSION_2],
]


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _key_at(t: Template) -> int:
    words, key = t.words.split(), t.key.split()
    return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


def _starts(words: Column, templates: list[Template]) -> Column:
    """Where each posting of ``words`` has its template start, sorted: place times number of templates, plus template."""
    spread = Counter(w for t in templates for w in set(t.words.split()))
    postings: dict[str, list[int]] = {}
    for n, t in enumerate(templates):
        for at in _indexed(t, spread):
            postings.setdefault(t.words.split()[at], []).append(n - at * len(templates))
    index = F.create_map(*[c for w, places in postings.items() for c in (F.lit(w), F.array(*map(F.lit, places)))])
    hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), (i * len(templates)).alias("at"))),
                    lambda h: h["word"].isin(*postings))
    return F.sort_array(F.flatten(F.transform(hits, lambda h: F.transform(index[h["word"]], lambda p: h["at"] + p))))


def _indexed(t: Template, spread: Counter) -> list[int]:
    """Positions of the template's rare words."""
    words, first = t.words.split(), _key_at(t)
    places = range(len(words)) if t.quoted else range(first, first + len(t.key.split()))
    return sorted(places, key=lambda i: (spread[words[i]], -len(words[i])))[:RARE]


def _placed(words: Column, starts: Column, templates: list[Template]) -> Column:
    """``array<struct<template, at, score>>`` of the templates found in ``words``."""
    indexed = [min(RARE, len((t.words if t.quoted else t.key).split())) for t in templates]
    enough = F.array(*[F.lit(n - n // RARE) for n in indexed])
    key_at = F.array(*[F.lit(_key_at(t)) for t in templates])
    key_words, all_words = (F.array(*[_strings(x.split()) for x in texts]) for texts in (
        [t.key for t in templates], [t.words for t in templates]))

    # equal starts lie side by side, so the first of enough of them has its equal that much further on
    agreed = F.filter(starts, lambda s, i: (F.get(starts, i + enough[F.pmod(s, F.lit(len(templates)))] - 1) == s)
                      & ((i == 0) | (F.get(starts, i - 1) != s)))
    candidates = F.transform(agreed, lambda s: F.struct(
        F.pmod(s, F.lit(len(templates))).alias("template"), F.floor(s / len(templates)).cast("int").alias("at")))
    standing = F.filter(candidates, lambda c: (c["at"] + key_at[c["template"]] >= 0) & (
        F.slice(words, F.greatest(c["at"] + key_at[c["template"]], F.lit(0)) + 1,
                F.size(key_words[c["template"]])) == key_words[c["template"]]))
    return F.transform(standing, lambda c: F.struct(
        c["template"].alias("template"), c["at"].alias("at"),
        (F.size(F.filter(all_words[c["template"]], lambda w, i: F.coalesce(F.get(words, c["at"] + i) == w, F.lit(False))))
         / F.size(all_words[c["template"]])).alias("score")))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``n_words``, ``phrases`` and ``notices``: arrays of
    ``label``, ``at`` (first word, from 0), ``n_words`` and ``score`` (0 to 1)."""
    templates = PHRASES + NOTICES
    labels = _strings([t.label for t in templates])
    lengths = F.array(*[F.lit(len(t.words.split())) for t in templates])
    named = lambda places: F.transform(places, lambda c: F.struct(
        labels[c["template"]].alias("label"), c["at"].alias("at"), lengths[c["template"]].alias("n_words"),
        c["score"].alias("score")))
    found = docs.withColumn("_words", split_words(F.lower(whole_text(text)), BETWEEN_WORDS)).withColumn(
        "_starts", _starts(F.col("_words"), templates)).withColumn("_found", _placed(F.col("_words"), F.col("_starts"), templates))
    return found.withColumns({
        "n_words": F.size("_words").cast("long"),
        "phrases": named(F.filter("_found", lambda c: c["template"] < len(PHRASES))),
        "notices": named(F.filter("_found", lambda c: c["template"] >= len(PHRASES))),
    }).drop("_words", "_starts", "_found")
