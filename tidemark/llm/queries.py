"""The operators over the ``documents`` table of a folder, with production settings.

Each job takes ``(spark, sf_dir)`` and returns its operator's result reduced to
counts, positions and digests, so that results can be compared cheaply.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.llm import bpe, centroids, decontaminate, fingerprints, license_scan, lm_score, packing, pii, quality_rules
from tidemark.llm import simhash, substring_dedup, token_alignment, token_store
from tidemark.llm.text import split_words, whole_text
from tidemark.session import new_work_dir


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_store_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as a token store and digest each document's ids as read back."""
    path = new_work_dir(spark, "token-store")
    token_store.write_token_store(_documents(spark, sf_dir), path, _tokenizer("byte_bpe_50k.json"), end_id=0)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column("tokens")
            ids, at = memoryview(lists.values.to_numpy()).cast("B"), lists.offsets.to_pylist()
            crc = pa.array([zlib.crc32(ids[4 * i:4 * j]) for i, j in zip(at, at[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*b.columns[:3], crc], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_store.read_token_store(spark, path).mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the corpus into sequences of 2048 ids and digest each piece."""
    pieces = packing.pack_documents(_documents(spark, sf_dir), _tokenizer("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def _joined(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of each document, with the places of the phrases."""
    found = license_scan.scan_licenses(_documents(spark, sf_dir).select("doc_id", "text"))
    starts, every = F.col("phrases.at"), F.concat("phrases", "notices")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        _joined(F.col("phrases.label")).alias("base_labels"), _joined(every["label"]).alias("labels"),
        F.coalesce(F.array_max(every["score"]), F.lit(0.0)).alias("score"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    base = ("email", "ip", "card", "phone")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    placed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = pii.find_pii(_documents(spark, sf_dir).select("doc_id", "text")).select("doc_id", "spans")
    return found.select(
        "doc_id", *[of_kind(k).alias(f"n_{k}") for k in base],
        F.sha2(placed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        placed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is kept: fixed lower bounds, then the learned rules."""
    judged = quality_rules.judge_documents(_documents(spark, sf_dir).select("doc_id", "text"),
                                           spark.read.parquet(f"{sf_dir}/labels.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def edit_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edit: its second half replaced by the start of the next document."""
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = fingerprints.with_next(_documents(spark, sf_dir), slices)
    cut = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - cut), F.substr("next_text", F.lit(1), cut))
    made = docs.withColumn("edited", edited).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fp", "next_fp", fingerprints.fingerprint(F.col("edited")).alias("edited_fp"))
    return made.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.to_hex(F.col("fp")).alias("fingerprint"),
        fingerprints.to_hex(F.col("edited_fp")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
        fingerprints.likeness(F.col("fp"), F.col("next_fp")).alias("near_next"))


def word_bpe_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with a word-level BPE file, decode the ids, and digest both."""
    made = bpe.encode_and_decode(_documents(spark, sf_dir), _tokenizer("word_bpe_49k.json"))
    n_tokens = F.when(F.col("ids") == "", 0).otherwise(F.regexp_count("ids", F.lit(" ")) + 1)
    return made.select("doc_id", n_tokens.cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 35 or more words that occur again and digest what is kept."""
    kept = substring_dedup.remove_repeats(_documents(spark, sf_dir).select("doc_id", "text"))
    words = F.array_join(split_words(whole_text()), " ")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near duplicates."""
    found = simhash.near_duplicate_groups(_documents(spark, sf_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by word counts and by a bigram model, trained on four fifths of them."""
    return lm_score.score_documents(_documents(spark, sf_dir))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items, and which items those are."""
    found = decontaminate.find_passages(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of each embedding, with the squared distances summed by cluster and over all."""
    rows, places = centroids.cluster_vectors(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(places)]
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))  # a row a cluster
    named = totals.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return rows.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut each document, and how common its links are."""
    aligned = token_alignment.align_tokenizers(
        spark, _documents(spark, sf_dir), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
