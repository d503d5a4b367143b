"""Alignment of two tokenizers: which of their ids stand for the same stretch of text.

Both tokenizers encode a text.  Byte offsets at which tokens of both end cut it into
groups, and within a group every token of the one is linked with every token of the
other.  How often a pair is linked, over the whole corpus, scores its links.

Pairs are counted through an inverted index.  Each task numbers the documents of its
blocks.  For every pair it holds a compressed bitmap of the documents with that link,
OR-merged from chunk to chunk, and bit planes of how many more links than one each
document has.  Bit counts of the first give a pair's documents, those of all its links.
The postings then carry the corpus-wide counts back to their documents, block by
block, so that no task holds more than one block and a pair found in every document
costs one row a block.

Defined cases: a null or empty text has no token, and neither has one that a tokenizer
does not reproduce byte by byte; null ids are kept; repeated rows count as documents
of their own; columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from sentencepiece import SentencePieceProcessor

from tidemark.llm.encoding import TextEncoder
from tidemark.session import new_work_dir

# A block numbers its documents in 16 bits.
BLOCK_DOCUMENTS = 65_536
BLOCK_CHARS = 32_000_000
CHUNK_CHARS = 4_000_000
# Tokens of either kind in a group, multiplied, from which equal ones are counted first.
LONG_GROUP = 1000
SEGMENTS_PER_CALL = 5000
PAIRS_PER_BATCH = 50_000

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_SEGMENTS = regex.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_BLANK = regex.compile(f"[{_SPACE}]")
_UNEVEN = regex.compile(f" [{_SPACE}]|[{_SPACE}] |[{_SPACE}]$")

_INDEX = ("block long, at int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "a int, b int, docs binary, planes array<binary>, n_docs int")
_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


class Segments(NamedTuple):
    """Aligned stretches of text.

    ``totals`` has a row for each: tokens by both tokenizers, groups and links.  Its
    ``n_pairs`` follow those of the one before in ``pairs`` (``a << 24 | b``) and
    ``links``, repeats included.  Unsound stretches are not reproduced by the tokens.
    """

    groups: list[str]
    totals: np.ndarray
    n_pairs: np.ndarray
    pairs: np.ndarray
    links: np.ndarray
    sound: np.ndarray


class _ByteEncoder(TextEncoder):
    """Byte-level ids; special tokens are plain text."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(t) for t in vocabulary]  # a letter a byte

    def joined_ids(self, texts: list[str]) -> np.ndarray:
        """A line break's id before those of each text."""
        line = self._words("\n")
        return np.frombuffer(line + line.join(map(self._words, texts)), "<u4").astype(np.int64)


class _PieceEncoder:
    """Ids of a sentencepiece model, which must not join line breaks to anything."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i).replace("▁", " ") for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.encode() for i, p in enumerate(pieces)]
        self.sizes = np.array([len(b) for b in self.bytes])
        if any("\n" in p for p in pieces):
            raise ValueError(f"{path} has pieces that contain line breaks")
        after_word = regex.compile(f"(?<=[^{_SPACE}])[{_SPACE}]")
        # white space that the model may join to what stands before it
        self.joins = {c for p in pieces for c in after_word.findall(p)}

    def joined_ids(self, texts: list[str]) -> list[int]:
        """A line break's id before those of each text."""
        ids = []
        for i in range(0, len(texts), SEGMENTS_PER_CALL):
            ids += self.model.encode("\n" + "\n".join(texts[i:i + SEGMENTS_PER_CALL]))[1:]  # it puts a space first
        return ids

    def spelled(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


class Aligner:
    """Aligns texts in stretches between which neither tokenizer joins anything."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.a, self.b = _ByteEncoder(byte_file), _PieceEncoder(piece_file)
        ids = range(max(len(self.a.sizes), len(self.b.sizes)))
        self.shown = {end: np.array([f"{i}{end}" for i in ids], object) for end in ",|;"}

    def cut(self, text: str) -> list[str]:
        """Words without the space before them where single spaces part them, else stretches with their white space."""
        if any(c in text for c in self.b.joins):
            return [" " + text]
        return text.split(" ") if not _UNEVEN.search(" " + text) else _SEGMENTS.findall(" " + text)

    def align(self, segments: list[str]) -> Segments:
        """Align segments as one text with line breaks between them."""
        texts = [s if _BLANK.match(s) else " " + s for s in segments]
        sound = np.ones(len(texts), bool)
        b = self.b.joined_ids(texts)
        if self.b.spelled(b) != ("\n" + "\n".join(texts)).encode():
            sound[:] = [self.b.spelled(self.b.joined_ids([t])) == f"\n{t}".encode() for t in texts]
            texts = [t if good else "" for t, good in zip(texts, sound)]
            b = self.b.joined_ids(texts)
        a, b = self.a.joined_ids(texts), np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])

        ends = np.zeros((2, a_ends[-1] + 1), bool)
        ends[0, a_ends], ends[1, b_ends] = True, True
        before = np.cumsum(ends[0] & ends[1])
        of_a, of_b = before[a_ends - 1], before[b_ends - 1]  # each token's group
        n_a, n_b = np.bincount(of_a), np.bincount(of_b)
        first_a, first_b = np.concatenate([[0], np.cumsum(n_a)]), np.concatenate([[0], np.cumsum(n_b)])

        sizes = np.array([len(t.encode()) + 1 for t in texts])
        lines = before[np.cumsum(sizes) - sizes]  # the line breaks' groups
        start, stop = lines + 1, np.append(lines[1:], len(n_a))
        product = n_a * n_b
        product[lines] = 0
        n_links = np.concatenate([[0], np.cumsum(product)])
        totals = np.stack([x[stop] - x[start] for x in (first_a, first_b, np.arange(len(n_a) + 1), n_links)], axis=1)

        pieces = np.empty(len(a) + len(b), object)
        last_a, last_b = np.diff(of_a, append=-1) != 0, np.diff(of_b, append=-1) != 0
        pieces[np.arange(len(a)) + first_b[of_a]] = np.where(last_a, self.shown["|"][a], self.shown[","][a])
        pieces[np.arange(len(b)) + first_a[of_b + 1]] = np.where(last_b, self.shown[";"][b], self.shown[","][b])
        shown, both = pieces.tolist(), first_a + first_b
        groups = ["".join(shown[i:j]) for i, j in zip(both[start].tolist(), both[stop].tolist())]
        return Segments(groups, totals, *_pairs(a, b, of_a, first_a, first_b, product, lines), sound)


def _pairs(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, first_a: np.ndarray, first_b: np.ndarray, product: np.ndarray,
           lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs for each segment, the pairs and their links."""
    segment = np.searchsorted(lines, np.arange(len(product)), side="right") - 1
    long = product > LONG_GROUP
    n = np.where(long | (product == 0), 0, np.diff(first_b))[of_a]
    index = np.repeat(first_b[of_a] - np.cumsum(n) + n, n) + np.arange(n.sum())
    pairs, owner = np.repeat(a, n) << 24 | b[index], np.repeat(segment[of_a], n)
    links = np.ones(len(pairs), np.int64)
    for g in np.flatnonzero(long):  # a long run of few ids
        (ids_a, times_a), (ids_b, times_b) = (np.unique(x[f[g]:f[g + 1]], return_counts=True) for x, f in ((a, first_a), (b, first_b)))
        pairs = np.append(pairs, np.add.outer(ids_a << 24, ids_b))
        links = np.append(links, np.multiply.outer(times_a, times_b))
        owner = np.append(owner, np.full(len(ids_a) * len(ids_b), segment[g]))
    order = np.argsort(owner, kind="stable")
    return np.bincount(owner, minlength=len(lines)), pairs[order], links[order]


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The worker's aligner, kept between tasks."""
    return Aligner(byte_file, piece_file)


def compressed(places: bytes, width: int) -> bytes:
    """A bitmap of ``width`` bytes, or the ascending 16-bit places of its bits where they take less."""
    if len(places) < width:
        return places
    bits = np.zeros(8 * width, bool)
    bits[np.frombuffer(places, "<u2")] = True
    return np.packbits(bits).tobytes()


def set_places(bitmap: bytes, width: int) -> np.ndarray:
    """The places of a compressed bitmap's bits."""
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8))) if len(bitmap) == width else np.frombuffer(bitmap, "<u2")


class _Chunk:
    """Texts whose distinct segments are aligned together."""

    def __init__(self) -> None:
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__  # a new segment gets the next number
        self.places: list[int] = []
        self.texts: list[list[int]] = []

    def add(self, place: int, segments: list[str]) -> None:
        self.places.append(place)
        self.texts.append(list(map(self.number.__getitem__, segments)))

    def align(self, aligner: Aligner) -> tuple[list[int], np.ndarray, list[str], Iterator[tuple[int, int, bytes]]]:
        """Places of the aligned texts, their totals and digests, and the postings of their pairs."""
        known = aligner.align(list(self.number))
        if not known.sound.all():
            kept = [i for i, ids in enumerate(self.texts) if known.sound[ids].all()]
            self.places, self.texts = [self.places[i] for i in kept], [self.texts[i] for i in kept]
        if not self.texts:
            return [], np.zeros((0, 4), np.int64), [], iter(())
        digests = [hashlib.sha256("".join([known.groups[i] for i in ids])[:-1].encode()).hexdigest() for ids in self.texts]
        used, lengths = np.concatenate(self.texts), np.array([len(ids) for ids in self.texts])
        totals = np.add.reduceat(known.totals[used], np.cumsum(lengths) - lengths)
        return self.places, totals, digests, _postings(known, np.repeat(np.array(self.places, np.int64), lengths), used)


def _postings(known: Segments, place: np.ndarray, segment: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """``(pair, plane, places)``: plane 0 has the pair's documents, plane k + 1 bit k of their further links."""
    firsts = np.cumsum(known.n_pairs) - known.n_pairs
    used, times = np.unique(place * len(firsts) + segment, return_counts=True)
    place, segment = np.divmod(used, len(firsts))
    n = known.n_pairs[segment]
    index = np.repeat(firsts[segment] - np.cumsum(n) + n, n) + np.arange(n.sum())
    keys = known.pairs[index] << 16 | np.repeat(place, n)
    order = np.argsort(keys, kind="stable")
    keys, total = keys[order], (known.links[index] * np.repeat(times, n))[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, further = keys[starts], np.add.reduceat(total, starts) - 1
    for plane in range(int(further.max()).bit_length() + 1):
        chosen = keys[further >> plane - 1 & 1 == 1] if plane else keys
        pair, places = chosen >> 16, (chosen & 0xFFFF).astype("<u2").tobytes()
        bounds = np.flatnonzero(np.diff(pair, prepend=-1, append=-1))
        for p, i, j in zip(pair[bounds[:-1]].tolist(), (2 * bounds).tolist(), (2 * bounds[1:]).tolist()):
            yield p, plane, places[i:j]


class _Block:
    """Documents numbered from 0 and the postings of their pairs."""

    def __init__(self, aligner: Aligner, number: int, most_documents: int, most_chunk_chars: int) -> None:
        self.aligner, self.number, self.chars, self.chunk_chars = aligner, number, 0, 0
        self.most_documents, self.most_chunk_chars = most_documents, most_chunk_chars
        self.doc_ids, self.digests, self.totals = [], [], np.zeros((most_documents, 4), np.int64)
        self.chunk, self.maps = _Chunk(), {}

    def add(self, doc_id: int | None, text: str) -> None:
        if text:
            self.chunk.add(len(self.doc_ids), self.aligner.cut(text))
        self.doc_ids.append(doc_id)
        self.digests.append("")
        self.chars += len(text)
        self.chunk_chars += len(text)
        if self.chunk_chars > self.most_chunk_chars:
            self.merge()

    def merge(self) -> None:
        """OR the chunk's bitmaps into the block's: its places follow all earlier ones."""
        if self.chunk.texts:
            at, totals, digests, postings = self.chunk.align(self.aligner)
            self.totals[at] = totals
            for i, digest in zip(at, digests):
                self.digests[i] = digest
            for pair, plane, places in postings:
                key = pair << 6 | plane
                self.maps[key] = self.maps.get(key, b"") + places
        self.chunk, self.chunk_chars = _Chunk(), 0

    def full(self) -> bool:
        return len(self.doc_ids) == self.most_documents or self.chars > BLOCK_CHARS

    def batches(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """A row for each document, then one for each pair."""
        def batch(n: int, columns: dict[str, object]) -> pa.RecordBatch:
            columns["block"] = np.full(n, self.number)
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

        self.merge()
        n = len(self.doc_ids)
        if n:
            totals = dict(zip(("n_a", "n_b", "n_groups", "n_links"), self.totals[:n].T.copy()))
            yield batch(n, {"at": np.arange(n), "doc_id": self.doc_ids, "groups_sha256": self.digests, **totals})
        width, pairs, docs, planes, n_docs = -(-n // 8), [], [], [], []
        for key in sorted(self.maps):
            places = self.maps.pop(key)
            if key & 63:
                planes[-1] += [b""] * ((key & 63) - 1 - len(planes[-1])) + [compressed(places, width)]
                continue
            if len(pairs) == PAIRS_PER_BATCH:
                yield batch(len(pairs), _pair_columns(pairs, docs, planes, n_docs))
                pairs, docs, planes, n_docs = [], [], [], []
            pairs.append(key >> 6)
            docs.append(compressed(places, width))
            planes.append([])
            n_docs.append(len(places) // 2)
        if pairs:
            yield batch(len(pairs), _pair_columns(pairs, docs, planes, n_docs))


def _pair_columns(pairs: list[int], docs: list[bytes], planes: list[list[bytes]], n_docs: list[int]) -> dict[str, object]:
    both = np.array(pairs)
    return {"a": both >> 24, "b": both & 0xFFFFFF, "docs": docs, "planes": planes, "n_docs": n_docs}


def write_index(docs: DataFrame, path: str, byte_file: str, piece_file: str, block_documents: int = BLOCK_DOCUMENTS,
                chunk_chars: int = CHUNK_CHARS) -> None:
    """Store the documents' alignments and the postings of their pairs, by block."""
    spark_types = [x.split() for x in _INDEX.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary())}
    schema = pa.schema([(n, types[t]) for n, t in spark_types])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, number = aligner(byte_file, piece_file), TaskContext.get().partitionId() << 32
        block = _Block(align, number, block_documents, chunk_chars)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                block.add(doc_id, text.as_py() or "")
                if block.full():
                    yield from block.batches(schema)
                    block = _Block(align, block.number + 1, block_documents, chunk_chars)
        yield from block.batches(schema)

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, _INDEX).write.parquet(path)


def pair_counts(index: DataFrame) -> DataFrame:
    """``a, b, n_docs, is_best``: documents that link each pair, and whether no other pair of ``a`` has more."""
    counts = index.where("a IS NOT NULL").groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"))
    return counts.withColumn("is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))


def _score_block(docs: pa.Table, postings: pa.Table) -> pa.Table:
    """Add up what each document's postings return."""
    docs = docs.sort_by("at")
    width, counts, best = -(-docs.num_rows // 8), np.zeros(docs.num_rows, np.int64), np.zeros(docs.num_rows, np.int64)
    for part in postings.to_batches():
        for bitmap, planes, n, is_best in zip(*[part.column(c).to_pylist() for c in ("docs", "planes", "total", "is_best")]):
            for times, bits in [(1, bitmap), *((1 << k, p) for k, p in enumerate(planes))]:
                places = set_places(bits, width)
                counts[places] += times * n
                if is_best:
                    best[places] += times
    names = [x.split()[0] for x in _RESULT.split(", ")]
    added = docs.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(counts))
    return added.select(names)


def align_tokenizers(spark: SparkSession, docs: DataFrame, byte_file: str, piece_file: str,
                     block_documents: int = BLOCK_DOCUMENTS, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per document: its tokens by both tokenizers, groups, links, links to the first
    tokenizer's most frequent partners, the sum of its links' document counts, and a digest of its groups."""
    path = new_work_dir(spark, "token-alignment")
    write_index(docs, path, byte_file, piece_file, block_documents, chunk_chars)
    index = spark.read.parquet(path)
    scores = pair_counts(index).withColumnRenamed("n_docs", "total")
    postings = index.where("a IS NOT NULL").select("block", "a", "b", "docs", "planes").join(scores, ["a", "b"])
    rows = index.where("a IS NULL").select(F.col("block").alias("of_block"), "at", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return rows.groupBy("of_block").cogroup(postings.drop("a", "b").groupBy("block")).applyInArrow(_score_block, _RESULT)
