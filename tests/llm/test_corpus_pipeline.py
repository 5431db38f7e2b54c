"""Stages of the corpus pipeline on rows that the stored documents do not have.

All texts here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies


def test_near_copies_keep_one_row_of_repeated_ones_and_texts_of_their_own(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(30)) for name in ("a", "b", "c"))
    rows = [(1, first), (1, first), (1, first), (2, first), (3, second), (3, second), (4, first), (4, third), (5, None), (5, None), (None, first), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s"))
    kept = drop_near_copies(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(1, first), (3, second), (4, third), (5, None), (None, first), (None, first)], key=str)
