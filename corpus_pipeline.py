"""From raw documents to packed training sequences, in stages that can be rerun singly.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table; all but the last
return the columns they were given.  ``run`` writes every stage's table to the
cluster's shared folder and reads it again for the next one, so a lost executor
costs no more than its stage.

Defined cases: rows with a null text or ``doc_id`` pass like others; repeated
rows count as near duplicates of each other; an empty table stays empty;
further columns are carried along, whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import packing, pii, quality_rules, simhash, substring_dedup
from tidemark.session import new_work_dir


def _apply(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run an operator on ids and texts, the other columns held aside so that no name can clash."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    done = operator(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others")))
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col("_others")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), columns["n_chars"])
    return done.select(*[v.alias(c) for c, v in columns.items()])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that rules learned from the labels reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _apply(docs, lambda d: quality_rules.drop_rejected(d, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that also stand elsewhere."""
    return _apply(docs, substring_dedup.remove_repeats)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return _apply(docs, pii.mask_pii)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids that fill training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
