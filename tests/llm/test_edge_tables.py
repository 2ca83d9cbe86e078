"""Empty tables, repeated rows and very long values give defined results everywhere."""

from __future__ import annotations

import corpus_pipeline
from curbwatch.llm import piece_encoding, quality_classifier, quality_rules, url_filter
from tests.helpers import rows_of
from tests.llm.builders import documents, model_file, odd_documents


def test_repeated_rows_get_equal_results_and_empty_tables_none(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id bigint, quality int")
    model = quality_classifier.fit_quality_model(docs, labels)
    operators = [
        lambda d: quality_rules.apply_quality_rules(d).select("doc_id", "quality.*"),
        lambda d: quality_classifier.score_quality(d, model),
        lambda d: piece_encoding.encode_pieces(d, model_file("piece_bpe_32k.model")),
    ]
    for operator in operators:
        once = rows_of(operator(docs))
        assert rows_of(operator(docs.unionByName(docs))) == sorted(once * 2)
        assert len(once) == docs.count() and operator(docs.limit(0)).count() == 0


def test_classifier_without_documents_scores_one_half(spark):
    docs = documents(spark, ["a b c", "a b c"])
    labels = spark.createDataFrame([(0, 1)], "doc_id bigint, quality int")
    model = quality_classifier.fit_quality_model(docs.limit(0), labels)
    assert {r.score for r in quality_classifier.score_quality(docs, model).collect()} == {0.5}


def test_long_and_repeated_urls(spark):
    # Made-up addresses.
    urls = ["http://a.example/" + "x" * 200_000 + "/casino/betting", "http://a.net/" + "y/" * 50_000, None] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, [("net", "/")], []).collect()}
    assert [found[i] for i in range(6)] == [(None, "block"), ("net/", "block"), (None, "allow")] * 2
    assert url_filter.judge_urls(pages.limit(0), [("net", "/")], []).count() == 0


def test_pipeline_of_no_documents(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, tables)
        assert found.count() == 0, name
        if name != "packing":
            assert found.columns == corpus_pipeline.COLUMNS
