"""Benchmark passages, vector clusters and tokenizer alignment against plain re-computations."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpus_tables import tables
from tidemark.llm import centroids, decontaminate, queries, token_alignment

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_rng = random.Random(5)
_vocabulary = [a + b for a in ("ka", "lo", "mé", "Ti", "9", "ω") for b in ("r", "st", "", "na")]
_prose = [" ".join(_rng.choices(_vocabulary, k=n)) for n in (30, 12, 10, 9, 3, 200)]


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _upper(text: str) -> str:
    """A-Z only: other letters differ from their capitals."""
    return re.sub("[a-z]", lambda m: m[0].upper(), text)


def _ids(ids) -> str:
    return hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()


def test_passages_equal_a_search_window_by_window(spark):
    items = [(1, _prose[0]), (10, _prose[1]), (2, _prose[2]), (2, _prose[2]), (3, _prose[3]), (4, _prose[4]), (5, ""),
             (6, None), (None, _prose[5])]
    docs = [(1, f"Intro, é: {_upper(_prose[0]).replace(' ', ' - ')}!\nend"), (2, " ".join(_prose[0].split()[4:15])), (3, None), (4, ""),
            (5, _prose[3]), (5, _prose[3]), (6, _prose[4] + " x " + _prose[4]), (7, "... ---"), (8, "x" * 50_000),
            (None, _prose[5] + " " + _prose[1]), (9, " ".join(_prose[0].split()[:9]))]
    made = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    several = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"), patterns_per_pass=70)
    expected = []
    for doc_id, text in docs:
        words, hit, found = WORD.findall(_lower(text)), set(), set()
        for item, its_text in items:
            its_words = WORD.findall(_lower(its_text))
            size = min(10, len(its_words))
            windows = {tuple(its_words[i:i + size]) for i in range(len(its_words) - size + 1)} if size else set()
            for i in range(len(words)):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= set() if item is None else {str(item)}
        expected.append((doc_id, len(words), len(hit), sorted(found)))
    key = lambda r: (str(r[0]), r[1:])
    assert sorted([tuple(r)[:4] for r in made.collect()], key=key) == sorted(expected, key=key)
    assert sorted(map(tuple, several.collect()), key=key) == sorted(map(tuple, made.collect()), key=key)
    first = next(r for r in made.collect() if r.doc_id == 1)
    text = docs[0][1]
    assert [text[s.start:s.end] for s in first.spans] == [_upper(_prose[0]).replace(" ", " - ")]


def test_passages_in_empty_tables(spark, tmp_path_factory):
    folder = tables(spark, tmp_path_factory, [(1, _prose[0])])
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert [tuple(r) for r in queries.benchmark_passages(spark, folder).collect()] == [(1, 30, 0, 0, _ids([]), False)]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decontaminate.find_passages(none, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == 0


def _plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int):
    """Every vector compared with every centroid, in Python's whole numbers."""
    drawn = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    places = [vectors[i] for i in drawn]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, p)), i) for i, p in enumerate(places))
    for _ in range(rounds):
        members = defaultdict(list)
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        places = [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else p for i, p in enumerate(places)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, places


def test_clusters_equal_plain_ones_with_few_comparisons(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 1, (7, 8))
    sound = {i: (centres[i % 7] + rng.normal(0, 0.15, 8)).tolist() for i in range(400)}
    sound |= {1000 + i: sound[0] for i in range(5)}
    odd = [(2000, None), (2001, [1.0] * 7), (2002, [math.nan] * 8), (2003, [math.inf] * 8), (2004, [None] + [1.0] * 7), (2005, [])]
    frame = spark.createDataFrame([*sound.items(), *odd], "vec_id long, embedding array<double>")
    made = centroids.cluster_vectors(spark, frame, k=7, rounds=4, size=8)
    rows = made.rows.collect()
    expected, places = _plain_clusters({i: [math.floor(64 * x) for x in v] for i, v in sound.items()}, 7, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in rows} == expected and len(rows) == len(sound)
    assert made.centroids == places
    assert sum(r.compared for r in rows) < len(rows) / 2


def test_a_bound_is_loosened_less_than_the_drift_but_enough():
    rng = np.random.default_rng(1)
    for _ in range(50):
        old, move = rng.normal(0, 10, (3, 5)), rng.normal(0, 2, (3, 5))
        radius = np.array([2.0, 0.0, 30.0])
        loosening = centroids.bound_loosening(old, old + move, radius)
        for i in range(3):
            drifts = [np.linalg.norm(move[j]) for j in range(3) if j != i]
            assert loosening[i] <= max(drifts) + 1e-5
            away = rng.normal(0, 1, (200, 5))
            inside = old[i] + away / np.linalg.norm(away, axis=1, keepdims=True) * radius[i]
            for j in range(3):
                if j != i:
                    gain = np.linalg.norm(inside - old[j], axis=1) - np.linalg.norm(inside - old[j] - move[j], axis=1)
                    assert gain.max() <= loosening[i]


def test_clusters_of_empty_and_tiny_tables(spark, tmp_path):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    none.write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert queries.vector_clusters(spark, f"{tmp_path}/none").collect() == []
    two = spark.createDataFrame([(1, [0.5] * 64), (2, [0.25] * 64)], "vec_id long, embedding array<float>")
    two.write.parquet(f"{tmp_path}/two/embeddings.parquet")
    rows = queries.vector_clusters(spark, f"{tmp_path}/two").collect()
    assert {(r.vec_id, r.distance, r.cluster_inertia, r.inertia) for r in rows} == {(1, 0, 0, 0), (2, 0, 0, 0)}


def _plain_alignment(texts: list[str | None], a_file: str, b_file: str) -> list[tuple]:
    """Whole texts encoded at once, groups from sets of offsets."""
    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    bytes_a = lambda i: bytes(byte_of[c] for c in a.id_to_token(i))
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    docs = []
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        spelled = [[bytes_a(i) for i in ids[0]], [bytes_b(i) for i in ids[1]]]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            docs.append(None)
            continue
        ends = [np.cumsum([len(x) for x in s]).tolist() for s in spelled]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        docs.append([tuple([i for i, e in zip(ids[k], ends[k]) if low < e <= high] for k in (0, 1))
                     for low, high in zip([0, *cuts], cuts)])
    links = [Counter((x, y) for g in d or [] for x in g[0] for y in g[1]) for d in docs]
    count = Counter(pair for c in links for pair in c)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    out = []
    for d, c in zip(docs, links):
        shown = ";".join(f"{','.join(map(str, g[0]))}|{','.join(map(str, g[1]))}" for g in d or [])
        out.append((sum(len(g[0]) for g in d or []), sum(len(g[1]) for g in d or []), len(d or []), sum(c.values()),
                    sum(n for p, n in c.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in c.items()),
                    hashlib.sha256(shown.encode()).hexdigest() if d else ""))
    return out


TEXTS = [None, "", " ", "Hello world", "Hello  world ", "\n\nTwo\n\nparagraphs, and\tmore. ", "crlf();\r\nline {\r\n}", "a▁b", "<|endoftext|> <s> <0x41>",
         "naïve café — größer 東京都 🙂🙂🙃", "x" * 3000, "=" * 301 + "-" * 97, "123456 7,890.12 1e-9", "Hello world", "tab\t\tend\n", "it's they're I'LL",
         "\x00\x1c \x85　q  z", "é ﬁ ½", "the " * 700]


@pytest.mark.parametrize("sizes", [(), (5, 20)], ids=["one block", "small blocks"])
def test_alignment_equals_whole_texts(spark, sizes):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = TEXTS + [t * 2 for t in TEXTS if t]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made = token_alignment.align_tokenizers(spark, docs, *files, *sizes).collect()
    assert [tuple(r)[1:] for r in sorted(made)] == _plain_alignment(texts, *files)
