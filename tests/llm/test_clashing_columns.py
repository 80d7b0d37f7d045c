"""Columns that bear an operator's working names pass through it unchanged, and empty tables work."""

import pytest
from pyspark.sql import functions as F

from cardlake.llm import  language, neighbours

NAMES = ["match", "predicted", "row", "deal", "its_doc", "its_copy", "gone", "split", "doc", "copy", "text_", "hash", "size"]
TEXT = "one two three four five six\nseven"


def _benchmark(spark):
    return spark.createDataFrame([(1, "one two three")], "item_id long, text string")


def _model(spark):
    rows = [(i, f"{word} " * 9, word[:2]) for i, word in enumerate(["the rain", "der regen"] * 20)]
    return language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def _rules(spark):
    return spark.createDataFrame([("b.org", "/", "block")], "host string, path string, verdict string")


def test_equal_ids_keep_the_smallest_vector(spark):
    rows = [(1, [2.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") == 2).collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 1.0)]
