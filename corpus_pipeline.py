"""Turn raw documents into packed training windows, stage by stage.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame``; its result is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.llm import packing, quality_classifier, quality_rules, queries, simhash, substring_dedup
from curbwatch.session import new_work_dir
from curbwatch.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_well_formed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rated = quality_rules.apply_quality_rules(docs.select(COLUMNS))
    return rated.filter("quality.kept").select(COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, finds good."""
    return quality_classifier.keep_good_documents(
        docs.select(COLUMNS), queries.trained_quality_model(spark, tables_dir), queries.GOOD_SCORE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, NULL ids last.

    Rows are told apart by id and text together, so different texts under one id stay.
    """
    rows = docs.select(COLUMNS).withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(rows, shingle=4, radius=4, doc_id="row_key").groupBy(
        F.col("doc_id").alias("row_key")).agg(F.min("component_id").alias("component_id"))
    ids = rows.groupBy("row_key").agg(F.min("doc_id").alias("doc_id"))
    first = ids.join(groups, "row_key").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
    return rows.dropDuplicates(["row_key"]).join(
        first.select("first.row_key"), "row_key", "left_semi").select(COLUMNS)


def cut_copied_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that others already hold; ``n_chars`` follows the text."""
    cut = substring_dedup.remove_copied_passages(docs.select(COLUMNS))
    return cut.withColumn("n_chars", F.when(F.col("removed_bytes") > 0, F.length("text")).otherwise(
        F.col("n_chars")).cast("bigint")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents' tokens in training windows, as ``packing.pack_documents`` returns them."""
    return packing.pack_documents(docs, queries.model_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_well_formed),
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("copied passages", cut_copied_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is kept in the shared work folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
