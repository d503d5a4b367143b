"""Token ids, the token store, packing and byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from corpus_tables import tables
from tidemark.llm import bpe, encoding, packing, queries

ODD = ["a", "B", " ", "  ", "\n", "\t", "'s", "'", "é", "é", "漢", "1", "²", ".", "!!", "\x1c", "\x85", "\xa0", " ",
       "<|endoftext|>", "'ll", "🙂", "\r\n", "Σ", "İ", "the", "ing", "K", "​", "ǅ"]


def mixtures(n):
    """Made-up texts of characters on which splitting rules differ."""
    rng = random.Random(7)
    return ["".join(rng.choices(ODD, k=rng.randint(0, 12))) for _ in range(n)]


TEXTS = [None, "", " ", "one two  three\n\nfour ", "x" * 5000, "same", "same", "word " * 3000, *mixtures(60)]
ROWS = [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3])]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    return tables(spark, tmp_path_factory, ROWS)


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_byte_level_ids():
    name = "byte_bpe_50k.json"
    mine, theirs = encoding.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name)), library(name)
    for t in mixtures(4000):
        assert mine.encode(t) == array("I", theirs.encode(t, add_special_tokens=False).ids).tobytes(), repr(t)


def test_word_level_ids_and_decoding():
    name = "word_bpe_49k.json"
    mine, theirs = bpe.WordBpe(os.path.join(os.environ["TOKENIZER_DIR"], name)), library(name)
    for t in [*mixtures(4000), "understandingly" * 40]:
        ids = theirs.encode(t, add_special_tokens=False).ids
        assert "".join(mine.encode(t)) == "".join(f" {i}" for i in ids), repr(t)
        assert mine.decode(mine.encode(t)) == theirs.decode(ids, skip_special_tokens=False)


def test_long_words_merge_alike():
    mine = bpe.WordBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(3)
    for _ in range(300):
        word = "".join(rng.choices("aeinrstth", k=rng.randint(2, 60)))
        parts = [*word[:-1], word[-1] + "</w>"]
        assert mine._merge_long(parts) == mine.parts(word)


def test_word_level_query(spark, docs):
    theirs, rows = library("word_bpe_49k.json"), queries.word_bpe_digest(spark, docs).collect()
    assert len(rows) == len(ROWS)
    for r in rows:
        ids = theirs.encode((ROWS[r.doc_id][1] if r.doc_id is not None else "no id") or "", add_special_tokens=False).ids
        text = theirs.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def ids_of(end):
    theirs = library("byte_bpe_50k.json")
    return lambda text: [*theirs.encode(text or "", add_special_tokens=False).ids, end]


def test_token_store(spark, docs):
    ids, at, want = ids_of(0), 0, []
    for i, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        own = ids(text)
        want.append((i, at, len(own), zlib.crc32(array("I", own).tobytes())))
        at += len(own)
    got = [tuple(r) for r in queries.token_store_digest(spark, docs).collect()]
    assert sorted(got, key=lambda r: r[1]) == want


def test_packing(spark, docs):
    ids, pieces, sequences = ids_of(1), {}, {}
    for r in queries.packed_pieces(spark, docs).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in ROWS:
        own, copies = ids(text), 2 if i == 3 else 1
        mine = sorted(pieces[i], key=lambda r: r.start)[::copies]
        assert [r.start for r in mine] == [sum(r.length for r in mine[:n]) for n in range(len(mine))]
        assert sum(r.length for r in mine) == len(own) == mine[0].doc_tokens
        assert all(r.ids_crc32 == zlib.crc32(array("I", own[r.start:r.start + r.length]).tobytes()) for r in mine)
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) in {1 << b for b in range(12)}


def packed(lengths, capacity=2048):
    """Documents of given lengths, each id its document's number and the last id 0, as sequences of pieces."""
    filler, sequences = packing.SequenceFiller(0, capacity), {}
    for i, n in enumerate(lengths, 1):
        filler.add(packing.Piece(i, 0, n, array("I", [i] * (n - 1) + [0]).tobytes()))
    filler.finish()
    for piece, sequence, _ in filler.done:
        sequences.setdefault(sequence, []).append(piece)
    return list(sequences.values())


def test_documents_stay_whole():
    rng = random.Random(5)
    lengths = [1 if rng.random() < 0.05 else min(int(rng.lognormvariate(5.5, 1.2)) + 2, 9000) for _ in range(5000)]
    sequences, starts = packed(lengths), {}
    for piece in sorted((p for s in sequences for p in s), key=lambda p: (p.doc_id, p.start)):
        assert piece.start == sum(starts.setdefault(piece.doc_id, []))
        starts[piece.doc_id].append(piece.length)
    assert [sum(starts[i]) for i in range(1, len(lengths) + 1)] == lengths
    fitting = [len(starts[i]) for i, n in enumerate(lengths, 1) if n <= 2048]
    assert sum(fitting) < 1.5 * len(fitting)
    full = [s for s in sequences if sum(p.length for p in s) == 2048]
    assert len(full) == sum(lengths) // 2048 and len(sequences) - len(full) <= 11
    assert all(any(b"".join(p.ids for p in s)) for s in sequences)


def test_sequences_hold_a_fixed_count_of_their_class():
    assert [[p.length for p in s] for s in packed([3, 3, 2, 3, 3, 2], 8)] == [[3, 3, 2], [3, 3, 2]]
    assert [[p.length for p in s] for s in packed([21], 8)] == [[8], [8], [1], [4]]
    assert [[p.length for p in s] for s in packed([1] * 20, 8)] == [[1] * 8, [1] * 8, [1] * 4]


def test_empty_tables(spark, tmp_path_factory):
    folder = tables(spark, tmp_path_factory, [])
    for query in (queries.token_store_digest, queries.packed_pieces, queries.word_bpe_digest, queries.license_labels,
                  queries.personal_data, queries.quality_verdicts, queries.edit_fingerprints, queries.repeated_passages,
                  queries.near_duplicates, queries.language_model_scores):
        assert query(spark, folder).count() == 0
