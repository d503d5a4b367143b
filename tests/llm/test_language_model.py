"""The n-gram trie and the language model against direct computation on made-up texts."""

from __future__ import annotations

import math
import mmap
import random
import re
from collections import Counter

import numpy as np
import pytest

from corpus_tables import tables
from tidemark.llm import lm_score, queries
from tidemark.llm.ngram_trie import BigramTrie, EliasFano


@pytest.mark.parametrize("top", [3, 1 << 20, (1 << 64) - 1])
def test_elias_fano(top):
    rng = random.Random(2)
    values = np.array(sorted(rng.randint(0, top) for _ in range(700)), np.uint64)
    packed = EliasFano.build(values)
    assert (packed[np.arange(700)] == values).all()
    wanted = np.array([rng.randint(0, top) for _ in range(300)], np.uint64)
    assert (packed.successor(wanted, np.zeros(300), np.full(300, 700)) == np.searchsorted(values, wanted)).all()


def test_trie_in_a_mapped_file(tmp_path):
    rng = random.Random(4)
    pairs = sorted({(rng.choice([5, 9, 1 << 63, (1 << 64) - 1]), rng.randrange(1 << 32)) for _ in range(500)})
    words, contexts = np.array([w for w, _ in pairs], np.uint64), np.array([c for _, c in pairs], np.uint32)
    logs = np.linspace(-7, 0, len(pairs))
    (tmp_path / "trie").write_bytes(BigramTrie.build(words, contexts, logs))
    with open(tmp_path / "trie", "rb") as f:
        trie = BigramTrie(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ))
    none = lambda i: np.full(len(i), 1.0)
    assert np.abs(trie.logs(words, contexts, none) - logs).max() < 1e-4
    assert (trie.logs(words + np.uint64(1), contexts, none)[words == 5] == 1).all()
    assert (trie.logs(words, contexts + np.uint32(1), none) == 1).sum() > 490


def corpus():
    rng = random.Random(9)
    follows = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}

    def text(n):
        words, last = [], "a"
        for _ in range(n):
            last = rng.choice(follows[last] if rng.random() < 0.9 else "abcdefghijklmnop")
            words.append(last if rng.random() < 0.95 else f"Rare{rng.randint(0, 99)}É")
        return " ".join(words).replace("b", "B")

    return [*enumerate([None, "", " \n", *[text(rng.randint(1, 120)) for _ in range(80)],
                         *["x Y " * 60] * 20]), (None, "a b"), (4, "a b")]


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("shard_tokens", [lm_score.SHARD_TOKENS, 500])
def test_scores(spark, tmp_path_factory, monkeypatch, shard_tokens):
    monkeypatch.setattr(lm_score, "SHARD_TOKENS", shard_tokens)
    monkeypatch.setattr(lm_score, "HOT_SHARE", 12)
    rows = corpus()
    train = [tokens(t) for i, t in rows if not lm_score.held_out(i)]
    single = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip([None, *t], t))
    total, space = sum(single.values()), sum(single.values()) + 0.5 * (len(single) + 1)
    want = {}
    for i, text in rows:
        t = tokens(text)
        share = lambda w: (single[w] + 0.5) / space
        model = [(pairs[b, w] + lm_score.PRIOR * share(w)) / (single[b] + lm_score.PRIOR) for b, w in zip([None, *t], t)]
        want.setdefault(i, []).append((len(t), sum(single[w] > 0 for w in t), total, sum(math.log10(share(w)) for w in t), sum(map(math.log10, model))))
    got = queries.language_model_scores(spark, tables(spark, tmp_path_factory, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        mine = (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score)
        assert any(mine == pytest.approx(w, abs=1e-2) and r.base_score == pytest.approx(w[3], rel=1e-9) for w in want[r.doc_id])
        assert r.held_out == lm_score.held_out(r.doc_id)
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)  # word order helps on texts it hasn't seen
