"""Near-duplicate documents by SimHash and ball hashing.

A fingerprint has a bit for each bit position that more than half of the text's
hashed shingles set.  Texts whose fingerprints differ in at most three bits are
linked, and links make groups.

Pairs are found in the middle.  Four masks of 16 bits each take one of the
differing bits out, whichever it is; the two left are met halfway, as each
fingerprint emits itself and its one-bit variants under every mask.  Distinct
fingerprints are shuffled on these variants, and those that share one are
verified.  A variant that very many share is linked by ``_linked_by_ball``,
whose work grows with their number, not with its square.

Defined cases: a null or empty text has fingerprint zero and links like any
other; repeated rows are one fingerprint; a null ``doc_id`` never names a group
unless all its rows have none.  Columns besides ``doc_id`` and ``text`` are
ignored by ``near_duplicate_groups`` and kept by ``drop_near_duplicates``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.session import checkpointed

MAX_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
BLOCK = 16
DIRECT_GROUP = 1024

# For each byte value, its eight bits.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8).reshape(-1, 1), axis=1, bitorder="little").astype(np.int64)
_BYTE_AT = 256 * np.arange(8)
_ONE = np.uint64(1)


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text; bytes' lower case and split know ASCII only."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    n = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:len(words) - n] + 1])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[n - 1:].tolist())],
                      np.uint64)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_AT).ravel(), minlength=2048).reshape(8, 256)
    return int(np.packbits((2 * (seen @ _BITS) > len(hashes)).ravel(), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` (64 bits) and ``fp``, the fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([simhash(t.as_py(), shingle_words) for t in b.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*b.columns[:2], pa.array(fps)], ["doc_id", "text_hash", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        hashed, "doc_id long, text_hash long, fp long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _variants(fp: Column) -> Column:
    """The fingerprint and its one-bit variants outside each block, the block's bits cleared."""
    every = (1 << 64) - 1
    blocks = [((1 << BLOCK) - 1) << at for at in range(0, 64, BLOCK)]
    return F.array(*[fp.bitwiseAND(_signed(every ^ block)).bitwiseXOR(_signed(flip))
                     for block in blocks for flip in (0, *[1 << i for i in range(64) if not block >> i & 1])])


def _linked_by_ball(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs within three bits do.

    Fingerprints that share a one-bit variant are within two bits, so each is
    linked to the variant's first.  For three bits, one side is of even parity
    and flips one bit, the other flips two; two of any three bits lie in the same
    half, so only pairs within a half are tried.
    """
    bits = _ONE << np.arange(64, dtype=np.uint64)
    keys, owners = np.concatenate([fps, (fps[:, None] ^ bits).ravel()]), np.concatenate([fps, np.repeat(fps, 64)])
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    first = np.searchsorted(keys, keys)
    links = [(owners, owners[first])]
    odd = np.bitwise_count(fps) & 1 == 1
    keys, owners = (fps[~odd, None] ^ bits).ravel(), np.repeat(fps[~odd], 64)
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    for i in range(64 if len(keys) else 0):
        for j in range(i + 1, 32 if i < 32 else 64):
            probe = fps[odd] ^ bits[i] ^ bits[j]
            at = np.minimum(np.searchsorted(keys, probe), len(keys) - 1)
            hit = keys[at] == probe
            links.append((fps[odd][hit], owners[at[hit]]))
    a, b = (np.concatenate(x) for x in zip(*links))
    return a[a != b], b[a != b]


def linked(keys: np.ndarray, fps: np.ndarray, direct_group: int = DIRECT_GROUP) -> tuple[np.ndarray, np.ndarray]:
    """Verified links among fingerprints with equal keys, the keys being sorted."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    links = [_linked_by_ball(np.unique(fps[s:s + n])) for s, n in zip(starts[sizes > direct_group], sizes[sizes > direct_group])]
    left = np.repeat(np.where(sizes > direct_group, 0, starts + sizes), sizes)  # the end of each row's group
    at, step = np.arange(len(keys)), 1
    while len(at := at[at + step < left[at]]):
        near = np.bitwise_count(fps[at] ^ fps[at + step]) <= MAX_BITS
        links.append((fps[at[near]], fps[at[near] + step]))
        step += 1
    a, b = (np.concatenate(x) for x in zip(*links)) if links else (fps[:0], fps[:0])
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
    return pairs[0], pairs[1]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by key; the last key's rows wait for the next batch."""
    keys = fps = np.empty(0, np.uint64)

    def found(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in linked(keys, fps)], ["src", "dst"])

    for b in batches:
        keys = np.concatenate([keys, b.column("key").to_numpy().view(np.uint64)])
        fps = np.concatenate([fps, b.column("fp").to_numpy().view(np.uint64)])
        if len(keys):
            done = len(keys) - np.count_nonzero(keys == keys[-1])
            yield found(keys[:done], fps[:done])
            keys, fps = keys[done:], fps[done:]
    yield found(keys, fps)


def _groups(prints: DataFrame) -> DataFrame:
    """``fp`` and ``root``, the same for all linked fingerprints; unlinked ones are absent."""
    distinct = prints.select("fp").distinct()
    by_variant = distinct.select(F.explode(_variants(F.col("fp"))).alias("key"), "fp")
    edges = by_variant.repartition("key").sortWithinPartitions("key").mapInArrow(_links, "src long, dst long")
    return connected_components(edges).select(F.col("node").alias("fp"), F.col("component").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest ``doc_id`` of the group, for every document."""
    prints = checkpointed(with_fingerprint(docs, shingle_words).select("doc_id", "fp"))
    root = F.coalesce("root", "fp")
    named = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("first")).join(_groups(prints), "fp", "left")
                         .select("fp", root.alias("root"), "first"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(names, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without all but one of each group: that of the smallest ``doc_id``, then text hash."""
    prints = checkpointed(with_fingerprint(docs, shingle_words))
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    firsts = (prints.groupBy("fp").agg(F.min(order).alias("kept")).join(_groups(prints), "fp", "left")
              .groupBy(F.coalesce("root", "fp")).agg(F.min("kept").alias("kept")).select("kept.doc_id", "kept.text_hash"))
    copies = prints.groupBy("doc_id", "text_hash").count()
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])
    kept = firsts.alias("f").join(copies.alias("c"), same(firsts, copies)).select(
        F.col("f.doc_id").alias("_kept_id"), F.col("f.text_hash").alias("_kept_hash"), (F.col("count") > 1).alias("_copied"))
    found = docs.join(kept, F.col("doc_id").cast("long").eqNullSafe(F.col("_kept_id")) & (F.xxhash64("text") == F.col("_kept_hash")))
    once = found.where(~F.col("_copied")).select(*docs.columns)
    repeated = found.where("_copied").dropDuplicates(["_kept_id", "_kept_hash"]).select(*docs.columns)
    return once.unionByName(repeated)
