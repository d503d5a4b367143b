"""Licence scan, personal data, quality statistics and fingerprints against plain Python.

All texts are made up for the tests, personal data, secrets and junk included.
"""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from corpus_tables import tables
from tidemark.llm import fingerprints, license_scan, pii, quality_rules, queries

CARD, IBAN, SECRET = "4111 1111 1111 1111", "GB82 WEST 1234 5698 7654 32", "0123456789abcdef" * 2
TEXTS = [
    None, "", " ", "\n\n", "one", "Licensed under CC BY-NC 4.0.\nAll rights reserved. all rights  RESERVED",
    "GNU General Public License, version 3. General-public\tlicense. ccé by cc by", "cc by" * 3, "CC BY all Rights reservedK",
    f"write to a.b@c.example.org_d@e.f or @x.y a@b {CARD} or 4111 1111 1111 1112, +1 (415) 555-0100 x",
    f"é🙂 ip 10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 0000.1.2.3 99999999999999999999.1.1.1 iban {IBAN} token={SECRET} {SECRET}",
    "+12 345 678 90- +1 +123456789012345678 + 5 a@b.c@d.e 1-2-3-4-5-6-7-8-9-0-1-2-3",
    "a b c a b c x\na b c\n a b c\na b c\n\n \n#$% <|> HEY!! ??", "w " * 300, "x\x1cy z t", "1" * 9000 + "@" * 9000,
    "The same line.\n" * 40 + "and " + "a.b" * 4000,
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """The texts, one of them twice."""
    return tables(spark, tmp_path_factory, [*enumerate(TEXTS), (None, TEXTS[5]), (3, TEXTS[3])])


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_labels(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    places = [(i, label) for phrase, label in (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
              for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def expected_spans(text):
    def luhn(v):
        d = [int(c) for c in v if c in "0123456789"]
        return 13 <= len(d) <= 19 and sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(reversed(d))) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text or "") if ok(m[0])]


def expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w in set(windows) if windows.count(w) > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def text_of(row):
    return TEXTS[5 if row.doc_id is None else row.doc_id]


def test_license_phrases(spark, docs):
    rows = queries.license_labels(spark, docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected_labels(text_of(r)), r.doc_id
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert {r.doc_id: r.labels for r in rows}[5] == "cc-by,cc-by-nc,reserved"


def test_license_versions_and_quotes(spark):
    """A label with a version needs that version, and a quoted licence text more than its first words."""
    granted = "Permission is hereby granted, free of charge, to any person"
    texts = {
        "Apache License, Version 1.1": "", "under the Apache License, Version 2.0": "apache-2.0", "Apache License 2.0": "apache-2.0",
        "the apache license v2.0": "apache-2.0", "Mozilla Public License 1.1": "", "Mozilla Public License, v. 2.0": "mpl-2.0",
        "Mozilla Public License Version 2.0": "mpl-2.0", "MIT License": "mit", "CC BY-NC 3.0": "cc-by-nc",
        f"{granted} obtaining a copy": "mit", f"x {granted} receiving a copy": "mit", f"{granted} or organization obtaining a copy": "",
    }
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan_licenses(made).orderBy("doc_id").select(F.array_join("notices.label", ",").alias("labels")).collect()
    assert dict(zip(texts, [r.labels for r in found])) == texts


def test_personal_data(spark, docs):
    rows = queries.personal_data(spark, docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        spans = expected_spans(text_of(r))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")], r.doc_id
        assert r.base_sha256 == hashlib.sha256(",".join("%s:%d:%d" % s for s in spans).encode()).hexdigest()
    more = {r.doc_id: r.spans for r in rows}[10]
    assert more.count("iban:") == 1 and more.count("secret:") == 2


def test_masked_text(spark):
    made = spark.createDataFrame([(1, f"to a@b.example, {CARD}!"), (2, None), (3, "clean")], "doc_id long, text string")
    assert [r.text for r in pii.mask_pii(made).orderBy("doc_id").collect()] == ["to <email>, <card>!", None, "clean"]


def test_bank_accounts_before_other_capitals(spark):
    """Made-up payment lines: what follows an account number doesn't hide it, nor does what stands before."""
    at, be, es = "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES9121000418450200051332"
    texts = {f"{at} BIC GIBAATWW": "<iban> BIC GIBAATWW", f"{be} EUR 50": "<iban> EUR 50", f"{es} 1234": "<iban> 1234",
             f"{at} {be} {IBAN}": "<iban> <iban> <iban>", f"é🙂 DE12 3456 7890 {at} OK": "é🙂 DE12 3456 7890 <iban> OK",
             f"{at[:-1]}2 BIC": f"{at[:-1]}2 BIC", f"{be}X": f"{be}X"}
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in pii.mask_pii(made).orderBy("doc_id").collect()] == list(texts.values())


def test_text_statistics(spark, docs):
    rows = queries.quality_verdicts(spark, docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        want = expected_counts(text_of(r))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and r.kept == (not r.base_failed)


def test_rules_on_held_out_documents(spark, data_dir):
    """Learned from one half of the labels, the rules find most junk of the other and keep good documents."""
    folder = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_rules.judge_documents(docs, labels.where("doc_id % 2 = 0"))
    n = {(r.quality, r.kept): r.n for r in judged.join(labels.where("doc_id % 2 = 1"), "doc_id")
         .groupBy("quality", "kept").agg(F.count("*").alias("n")).collect()}
    assert n[1, True] >= 0.97 * (n[1, True] + n.get((1, False), 0))
    assert n[0, False] >= 0.6 * (n[0, False] + n.get((0, True), 0))
    assert quality_rules.drop_rejected(docs, labels.where("doc_id % 2 = 0")).count() == (
        {r.kept: r.n for r in judged.groupBy("kept").agg(F.count("*").alias("n")).collect()}[True])


def test_fingerprints_of_edits(spark, docs):
    order = sorted(((-1 if i is None else i, t or "") for i, t in [*enumerate(TEXTS), (None, TEXTS[5]), (3, TEXTS[3])]))
    want = []
    for (i, t), (_, after) in zip(order, order[1:] + order[:1]):
        cut = len(t) // 2
        want.append((i, len(t), hashlib.sha256((t[:len(t) - cut] + after[:cut]).encode()).hexdigest()))
    rows = queries.edit_fingerprints(spark, docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == sorted(want)
    assert len({r.fingerprint for r in rows if r.doc_id in (None, 5)}) == 1
    assert all(0 <= x <= 1 for r in rows for x in (r.near_edited, r.near_next))


def test_fingerprints_add_up(spark):
    fp = lambda t: fingerprints.fingerprint(F.lit(t))
    lines = [f"paragraph {i}" for i in range(40)]
    row = spark.range(1).select(
        (fp("\n".join(lines)) == fp("\n".join(reversed(lines)))).alias("any_order"),
        (fingerprints.insert(fp("\n".join(lines[:9])), fp("\n".join(lines[9:]))) == fp("\n".join(lines))).alias("inserted"),
        (fingerprints.delete(fp("\n".join(lines)), fp("\n".join(lines[9:]))) == fp("\n".join(lines[:9]))).alias("deleted"),
        (fp("a\na\nb") != fp("a\nb")).alias("counted"),
        fingerprints.likeness(fp("\n".join(lines)), fp("\n".join(lines[:30]))).alias("near"),
        fingerprints.likeness(fp("\n".join(lines)), fp("something else")).alias("far")).first()
    assert row.any_order and row.inserted and row.deleted and row.counted and row.near > 0.3 > row.far


def test_likeness_of_halves(spark):
    """A text with half its words kept is told from an unrelated one, whatever its length and number of paragraphs."""
    def words(name, n, line):
        made = [f"{name}{i * 7919 % 100003:x}{'aesdnt'[i % 6]}" for i in range(n)]
        return "\n".join(" ".join(made[i:i + line]) for i in range(0, n, line))

    made = [(n, words("a", n, line), words("b", n, line)) for n, line in ((40, 40), (400, 400), (60_000, 6), (60_000, 60_000))]
    made.append((0, "again " * 3000, "other " * 3000))
    fp = lambda c: fingerprints.fingerprint(c)
    half = F.concat(F.substr("a", F.lit(1), (F.length("a") / 2).cast("int")), F.substr("b", F.lit(1), (F.length("b") / 2).cast("int")))
    rows = spark.createDataFrame(made, "n int, a string, b string").select(
        "n", fingerprints.likeness(fp(F.col("a")), fp(half)).alias("near"),
        fingerprints.likeness(fp(F.col("a")), fp(F.col("b"))).alias("far")).collect()
    assert len(rows) == 5 and all(r.near > 0.1 > 2 * r.far for r in rows), rows


def test_personal_data_in_long_lists(spark):
    """Thousands of matches in one text, most of them dropped in the first and none in the second."""
    numbers = "12; é " * 3000 + "mail ü@x a.b@c.de " + "3; " * 500
    addresses = "".join(f"u{i}@mail.example, " for i in range(1234)) + "end"
    docs = spark.createDataFrame([(1, numbers), (2, addresses)], "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.find_pii(docs).collect()}
    assert spans[1] == [("email", numbers.index("a.b@"), numbers.index("a.b@") + 8)]
    starts = [addresses.index(f"u{i}@") for i in range(1234)]
    assert spans[2] == [("email", s, addresses.index(",", s)) for s in starts]
    masked = {r.doc_id: r.text for r in pii.mask_pii(docs).collect()}
    assert masked == {1: numbers.replace("a.b@c.de", "<email>"), 2: "<email>, " * 1234 + "end"}
