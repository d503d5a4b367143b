"""A corpus as token ids in Parquet, for training jobs that read selectively.

A store has one row per document, in ascending ``doc_id`` order over the files:
``doc_id``, ``range_id`` (the file range, ascending), ``range_start`` (the ids
before the document in its range), ``n_tokens`` and ``tokens`` (a list column).
Ids are dictionary-encoded; the other columns ascend or are small and are
delta-encoded.  Row groups and pages are small, and Parquet's page indexes hold
the bounds of each page, so a reader of some documents skips the pages of all
others, and a reader of the metadata never touches the ids.

Defined cases: a null or empty text holds the end id alone; a null ``doc_id``
sorts first; repeated rows are stored as often as they come; an empty table
gives an empty store.  Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import encoded

ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 500

STORE_SCHEMA = "doc_id long, range_id int, range_start long, n_tokens long, tokens array<int>"


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      row_group_bytes: int = ROW_GROUP_BYTES, page_rows: int = PAGE_ROWS) -> None:
    """Encode every whole text, append ``end_id`` and write the store to ``path``.

    Texts are dealt to ranges of ``doc_id`` before they are encoded, so each is
    encoded once and every file is written in order by one task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_id, done = TaskContext.get().partitionId(), 0
        for rows, texts in encoded(batches, tokenizer_file):
            texts = [ids + end for ids in texts]
            n = np.fromiter(map(len, texts), np.int64, len(texts)) // 4
            ends = np.cumsum(n)
            tokens = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32),
                                              pa.array(np.frombuffer(b"".join(texts), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.full(len(n), range_id, np.int32)), pa.array(done + ends - n),
                 pa.array(n), tokens], ["doc_id", "range_id", "range_start", "n_tokens", "tokens"])
            done += int(ends[-1])

    (docs.select(F.col("doc_id").cast("long"), "text")
         .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(encode, STORE_SCHEMA)
         .write.option("parquet.writer.version", "PARQUET_2_0")
         .option("parquet.block.size", row_group_bytes)
         .option("parquet.page.row.count.limit", page_rows)
         .option("parquet.enable.dictionary", "false")
         .option("parquet.enable.dictionary#tokens.list.element", "true")
         .parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens``.

    Only the totals of the ranges are summed in order.  They are one row for each
    range that was written, so they are broadcast and no token list is shuffled.
    """
    store = spark.read.schema(STORE_SCHEMA).parquet(path)
    before = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    ranges = store.groupBy("range_id").agg(F.sum("n_tokens").alias("total")).select(
        "range_id", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return store.join(F.broadcast(ranges), "range_id").select(
        "doc_id", (F.col("base") + F.col("range_start")).alias("start"), "n_tokens", "tokens")
