"""The operators applied to whole tables of a folder: ``f(spark, tables_dir)``.

Tokenizer and model files come from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.llm import (packing, phrases, piece_encoding, quality_classifier, quality_rules, simhash,
                           substring_dedup, token_counts, token_files, toxicity, url_filter, vector_search)
from curbwatch.session import new_work_dir
from curbwatch.sources.tables import table_path

BLOCKED_PAGES = [("net", "/"), ("example.com", "/de/")]
ALLOWED_PAGES = [("example.net", "/en/"), ("org", "/fr/")]
GOOD_SCORE = 0.7  # documents scored at least this are predicted to be good
TOXIC_SCORE = 0.3  # documents scored at least this are predicted to be toxic


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def model_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in training windows of 2048 tokens."""
    return window_places(packing.pack_documents(
        _table(spark, tables_dir, "documents"), model_file("word_bpe_49k.json"), end_id=1))


def window_places(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "sequence_length")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return vector_search.nearest_vectors(_table(spark, tables_dir, "embeddings"),
                                         lambda vec_id: vec_id % 50 == 0, nearest=5)


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in token files written and read back."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"),
                                  model_file("byte_bpe_50k.json"), end_id=0, path=path)
    return token_files.read_token_files(spark, path, with_ids=False)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    rated = quality_rules.apply_quality_rules(_table(spark, tables_dir, "documents"))
    return rated.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which rule."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), BLOCKED_PAGES, ALLOWED_PAGES)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def trained_quality_model(spark: SparkSession, tables_dir: str) -> quality_classifier.QualityModel:
    """The quality model learned from all documents and labels but the held-out ones."""
    return quality_classifier.fit_quality_model(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels").filter(~held_out()))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score and prediction for every document."""
    scored = quality_classifier.score_quality(_table(spark, tables_dir, "documents"),
                                              trained_quality_model(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def documents_without_copied_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold, and what was cut."""
    return substring_dedup.remove_copied_passages(_table(spark, tables_dir, "documents")).select(
        "doc_id", "text", "removed_spans", "removed_bytes")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids as number and digest, their decoding's digest, and the
    bytes of the text that each piece stands for."""
    pieces = piece_encoding.encode_pieces(_table(spark, tables_dir, "documents"),
                                          model_file("piece_bpe_32k.model"))
    return pieces.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "begins", "ends")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"),
                                       model_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 firmest phrases of every language."""
    return phrases.mine_collocations(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score and prediction for every document, and its likely toxic words."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, _table(spark, tables_dir, "labels").filter(~held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "spans")
