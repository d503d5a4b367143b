"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from corpus_tables import tables


def test_stages_keep_rows_and_columns(spark, tmp_path_factory):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good), (2, good + " more"), (3, good.upper()), (4, "write to someone@mail.example today"), (5, None), (6, ""),
            (None, "no id here"), (4, "write to someone@mail.example today")]
    folder = tables(spark, tmp_path_factory, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.schema.simpleString() == before.schema.simpleString()
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality_rules"]) == {1, 2, 3, 4, 5, 6, None}
    assert set(kept["near_duplicates"]) >= {1, 4, 5, None} and not {3, 6} & set(kept["near_duplicates"])
    assert kept["personal_data"][4] == "write to <email> today"


def test_run(spark, tmp_path_factory):
    folder = tables(spark, tmp_path_factory, [(1, "one text"), (2, "another text")])
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {1, 2}
    assert corpus_pipeline.run(spark, tables(spark, tmp_path_factory, [])).count() == 0
