"""Small document tables that tests write and read back."""

from __future__ import annotations


def tables(spark, tmp_path_factory, rows: list[tuple]) -> str:
    """A folder with ``documents`` of (doc_id, text), with columns that clash with
    the operators' own, and empty ``labels``."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*r, "x", -1) for r in rows], "doc_id long, text string, spans string, n_words int").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder
