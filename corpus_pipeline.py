"""From crawled documents to packed training sequences, in five stages.

Each stage reads what the one before it kept. ``run`` writes every stage's result
as Parquet in the session's shared folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import decontamination, fingerprints, language, lines, packing
from cardlake.llm.tables import store
from cardlake.sources.tables import read_table

#: A document stays if one language has at least this probability.
LEAST_CERTAINTY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in a recognisable language."""
    model = language.fit_languages(docs.where(~language.held_out()))
    predicted = language.predict_languages(docs, model)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_CERTAINTY)
    return predicted.where(known).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document or line has, and documents of nothing else."""
    rest = lines.deduplicate_lines(docs).where(~((F.col("lines_removed") > 0) & ~F.col("text").rlike(r"\S")))
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, a NULL id
    only if there is no other.

    Ids may be NULL or repeated, so rows are told apart by their place in the files that
    ``docs`` is read from.
    """
    row = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("place"),
    )
    rows = docs.select("*", row.alias("_row"))
    groups = fingerprints.near_duplicates(rows, id_col="_row")
    copies = groups.where("_row.file != component_id.file OR _row.place != component_id.place")
    places = copies.select(F.col("_row.file").alias("_file"), F.col("_row.place").alias("_place"))
    same = (F.col("_row.file") == F.col("_file")) & (F.col("_row.place") == F.col("_place"))
    return rows.join(places, same, "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark items."""
    found = decontamination.match_benchmark(docs, read_table(spark, data_dir, "benchmark"))
    return found.where("NOT contaminated").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where the token pieces of each document lie in the training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
