"""The whole corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, source string, lang string, text string, ids string"


def _tables(spark, folder, rows, items):
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(100)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_keeps_clean_documents_only(spark, tmp_path):
    random = np.random.default_rng(1)
    draw = lambda n: " ".join(f"word{k}" for k in random.integers(0, 3000, n))
    texts = {k: draw(200) for k in range(100)}
    item = draw(40)
    texts |= {200: None, 201: "", 202: "too short", 203: texts[3], 204: texts[3], 205: f"{draw(60)} {item} {draw(60)}", 206: "the same eight words over and over again " * 9}
    texts[207] = f"{draw(100)} someone@host.example.org {draw(100)}"
    rows = [(k, None if k % 2 else "web", "en", t, "x") for k, t in texts.items()]
    rows.append(rows[5])  # a repeated row
    _tables(spark, tmp_path, rows, [(1, item), (2, None)])
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in placed if r.piece == 0) == [*range(100), 207]
    places = sorted((r.sequence_id, r.offset, r.length) for r in placed)
    for (s, offset, length), (after, start, _) in zip(places, places[1:], strict=False):
        assert start == (offset + length if s == after else 0)


def test_every_stage_but_the_last_returns_documents(spark, tmp_path):
    rows = [(k, "web", "en", " ".join(f"word{k * i % 997}" for i in range(1, 80)), "x") for k in range(1, 30)]
    _tables(spark, tmp_path, rows, [(1, "some other words")])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).schema.simpleString() == docs.schema.simpleString()


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_pipeline_over_nothing(spark, tmp_path, rows):
    _tables(spark, tmp_path, rows, [(1, "some words")])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
