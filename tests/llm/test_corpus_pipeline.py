"""Stages of the corpus pipeline on built tables."""

from __future__ import annotations

from corpus_pipeline import drop_near_duplicates


def test_one_row_of_each_class_stays_whatever_the_ids(spark):
    a, b, c, d = (" ".join(f"{k}{i}" for i in range(60)) for k in "abcd")
    rows = [(1, a), (5, a + " more"), (5, b), (7, c), (7, c), (None, d), (None, d), (None, a), (8, None), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (5, b), (7, c), (None, d), (8, None), (9, "")], key=str)
