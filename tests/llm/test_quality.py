"""The quality classifier on held-out labels and on odd inputs."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from tablecraft.llm.quality import fit_on_documents, pooled, quality_scores, score_documents, text_statistics


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r.doc_id: r for r in quality_scores(spark, folder).collect()}
    labels = [r for r in spark.read.parquet(f"{folder}/labels.parquet").collect() if zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(got[r.doc_id].held_out for r in labels)
    bad = [got[r.doc_id].predicted for r in labels if not r.quality]
    good = [got[r.doc_id].predicted for r in labels if r.quality]
    assert np.mean(bad) < 0.05
    assert np.mean(good) > 0.97


def test_no_labels_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (None, "x", 7)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int")
    assert [r.score for r in score_documents(docs, fit_on_documents(docs, labels)).collect()] == [0.5] * 3


def test_statistics_do_not_depend_on_neighbours():
    texts = ["A b b.\n", None, "", "é" * 5, "x " * 2_000_000, "A b b.\n"]
    together = text_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        assert np.allclose(text_statistics(pa.array([text], pa.string())), together[i])


def test_pooling():
    assert pooled(np.array([0.0, 1, 0, 1]), np.array([1, 1, 3, 1])).tolist() == [0, 0.25, 0.25, 1]
