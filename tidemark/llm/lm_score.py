"""Log probabilities of whole texts under a bigram model trained on the corpus itself.

The model smooths a word's share after its predecessor with its overall share
(a Dirichlet prior worth ``PRIOR`` words).  Its log probability is a sum of a
part that needs the word's counts and one that needs the predecessor's, so each
token is sent once, to the shard that holds its word, and both parts are added
there.  A shard builds the trie of its words from the training tokens, scores
all of its tokens and returns sums for each document.

Texts travel as compact arrays, one row for a block of documents and a shard.
The number of shards follows the number of tokens, so a shard's size doesn't
grow.  Words with more than one in ``HOT_SHARE`` tokens, of which there can be
no more than ``HOT_SHARE``, are dealt out by their predecessor as well, and pairs
of words that are as frequent by their block of documents.  The counts of both are
given to every shard.

Defined cases: a null or empty text is one end token; a null ``doc_id`` counts
as an empty one when documents are split into training and held-out ones;
repeated rows are trained on as often as they come.  Columns besides ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.ngram_trie import BigramTrie
from tidemark.session import checkpointed

PRIOR = 30.0
HOT_SHARE = 2000
SHARD_TOKENS = 3_000_000
BLOCK_TOKENS = 1_000_000
BLOCK_DOCS = 1 << 15

END = xxhash.xxh64_intdigest(b"\n")  # white space is in no word
_TRAIN = np.uint16(BLOCK_DOCS)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def held_out(doc_id: int | None) -> bool:
    """Every fifth document or so, by its id's checksum."""
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 5 == 1


def _token_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().lower().split()
    return np.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), np.uint64(END))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and token hashes of consecutive documents, about ``BLOCK_TOKENS`` tokens at a time."""
    ids, tokens, n = [], [], 0
    for b in batches:
        for doc_id, text in zip(b.column("doc_id"), b.column("text")):
            ids.append(doc_id.as_py())
            tokens.append(_token_hashes(text.as_py()))
            n += len(tokens[-1])
            if n >= BLOCK_TOKENS or len(ids) == BLOCK_DOCS:
                yield ids, tokens
                ids, tokens, n = [], [], 0
    if ids:
        yield ids, tokens


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, tokens in _blocks(batches):
        train = [t for i, t in zip(ids, tokens) if not held_out(i)]
        words, n = np.unique(np.concatenate([np.empty(0, np.uint64), *train]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _contexts(words: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each word's predecessor; the end of one text stands before the next."""
    before = np.concatenate([[np.uint64(END)], words[:-1]])
    return (before * _MIX >> np.uint64(32)).astype(np.uint32)


def _pairs(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return words ^ (contexts + np.uint64(1)) * _MIX


def _frequent(counts: DataFrame, total: int) -> np.ndarray:
    """Hashes, ascending, and counts of what has more than one in ``HOT_SHARE`` tokens: fewer than ``HOT_SHARE`` rows."""
    rows = counts.where(F.col("n") * HOT_SHARE > total).collect()
    return np.array(sorted((r.word & (1 << 64) - 1, r.n) for r in rows), np.uint64).reshape(-1, 2)


def _find(frequent: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are frequent, and the places of those that are."""
    at = np.searchsorted(frequent[:, 0], hashes)
    found = at < len(frequent)
    found[found] = frequent[at[found], 0] == hashes[found]
    return found, at


def score_documents(docs: DataFrame, prior: float = PRIOR) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by single words, half a count added to each)
    and ``score`` (by the model), both as log10 probabilities of the whole text."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    counts = checkpointed(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    hot = _frequent(counts, total)
    shards = max(1, math.ceil(1.25 * total / SHARD_TOKENS))
    space = total + 0.5 * (distinct + 1)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only pairs of two frequent words can be frequent."""
        for ids, tokens in _blocks(batches):
            words = np.concatenate(tokens)
            often = _find(hot, words)[0]
            often[1:] &= often[:-1].copy()
            often &= np.repeat([not held_out(i) for i in ids], [len(t) for t in tokens])
            pairs, n = np.unique(_pairs(words, _contexts(words))[often], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["word", "n"])

    hot_pairs = _frequent(texts.mapInArrow(count_pairs, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), total)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId() << 32, 0
        for ids, tokens in _blocks(batches):
            lengths = np.array([len(t) for t in tokens])
            words = np.concatenate(tokens)
            contexts = _contexts(words)
            owners = np.repeat(np.arange(len(ids), dtype=np.uint16) | np.array([0 if held_out(i) else _TRAIN for i in ids], np.uint16), lengths)
            own_shard = np.uint64(xxhash.xxh32_intdigest(f"{task + number}"))
            shard = (words + np.where(_find(hot, words)[0], contexts, 0).astype(np.uint64)) % np.uint64(shards)
            shard[_find(hot_pairs, _pairs(words, contexts))[0]] = own_shard % np.uint64(shards)
            order = np.lexsort((words, shard))
            words, contexts, owners, shard = words[order], contexts[order], owners[order], shard[order]
            edges = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
            rows = []
            for s in range(shards):
                own = slice(edges[s], edges[s + 1])
                if edges[s] < edges[s + 1] or s == 0:
                    different, n = np.unique(words[own], return_counts=True)
                    rows.append((s, task + number, different.tobytes(), n.astype(np.uint32).tobytes(), contexts[own].tobytes(),
                                 owners[own].tobytes(), None if s else ids, None if s else lengths.tolist()))
            number += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int32(), pa.int64(), *[pa.binary()] * 4, pa.list_(pa.int64()), pa.list_(pa.int64())))],
                ["shard", "block", "words", "runs", "contexts", "owners", "ids", "lengths"])

    def score(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(v.as_py(), kind) for v in table.column(name)]
        words = np.concatenate([np.repeat(w, n) for w, n in zip(read("words", np.uint64), read("runs", np.uint32))])
        contexts, owners = np.concatenate(read("contexts", np.uint32)), read("owners", np.uint16)
        trained = np.concatenate(owners) >= _TRAIN
        order = np.lexsort((contexts, words))
        w, c = words[order], contexts[order]
        new_word = np.concatenate([[True], w[1:] != w[:-1]])[:len(w)]
        new_pair = new_word | np.concatenate([[True], c[1:] != c[:-1]])[:len(w)]
        pair, seen = np.flatnonzero(new_pair), np.concatenate([[0], np.cumsum(trained[order])])
        pair_count = np.diff(seen[np.append(pair, len(w))])
        found, at = _find(hot_pairs, _pairs(w[pair], c[pair]))
        pair_count[found] = hot_pairs[at[found], 1]
        word = np.flatnonzero(new_word)
        word_count = np.diff(seen[np.append(word, len(w))])
        found, at = _find(hot, w[word])
        word_count[found] = hot[at[found], 1]
        of_word = np.cumsum(new_word)[pair] - 1
        expected = prior * (word_count[of_word] + 0.5) / space
        in_training = pair_count > 0
        trie = BigramTrie(BigramTrie.build(w[pair][in_training], c[pair][in_training],
                                           np.log10(pair_count + expected)[in_training]))
        share = trie.logs(w[pair], c[pair], lambda i: np.log10(expected[i]))
        # a word is also the next one's predecessor, and the end that of the first
        by_pair = np.stack([share - np.log10(word_count[of_word] + prior), np.log10(word_count[of_word] + 0.5), word_count[of_word] > 0])
        values = np.empty((3, len(w)))
        values[:, order] = by_pair[:, np.cumsum(new_pair) - 1]
        out, start = [], 0
        for block, docs_of in zip(table.column("block"), owners):
            docs_of = (docs_of & ~_TRAIN).astype(np.int64)
            present = np.flatnonzero(np.bincount(docs_of))
            sums = np.stack([np.bincount(docs_of, v)[present] for v in values[:, start:start + len(docs_of)]]) if len(present) else np.empty((3, 0))
            out.append((block.as_py(), present.astype(np.uint16).tobytes(), sums.tobytes()))
            start += len(docs_of)
        made = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.binary(), pa.binary()))]
        return pa.Table.from_arrays([*made, table.column("ids"), table.column("lengths")], ["block", "docs", "sums", "ids", "lengths"])

    def gather(table: pa.Table) -> pa.Table:
        head = next(i for i, ids in enumerate(table.column("ids")) if ids.is_valid)
        ids, n = table.column("ids")[head].as_py(), np.array(table.column("lengths")[head].as_py())
        sums = np.zeros((3, len(ids)))
        for at, part in zip(table.column("docs"), table.column("sums")):
            at = np.frombuffer(at.as_py(), np.uint16)
            sums[:, at] += np.frombuffer(part.as_py(), np.float64).reshape(3, len(at))
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "held_out": [held_out(i) for i in ids], "n_tokens": n,
            "n_known": np.rint(sums[2]).astype(np.int64), "train_tokens": np.full(len(ids), total),
            "base_score": sums[1] - n * math.log10(space), "score": sums[0]})

    packed = "words binary, runs binary, contexts binary, owners binary, ids array<long>, lengths array<long>"
    return (texts.mapInArrow(deal, f"shard int, block long, {packed}")
            .groupBy("shard").applyInArrow(score, "block long, docs binary, sums binary, ids array<long>, lengths array<long>")
            .groupBy("block").applyInArrow(gather, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                                   "train_tokens long, base_score double, score double"))
