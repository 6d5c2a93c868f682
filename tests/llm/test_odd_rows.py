"""NULLs in every column, repeated rows and clashing column names. All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyroute.llm import decontaminate, language, near_dedup, neighbours, packing, quality, repeats, secret_scan, toxicity, warc

LONG = " ".join(f"common{i} passage" for i in range(40))
ROWS = [(1, LONG, "aa", "s"), (2, LONG + " end", None, "s"), (2, LONG + " end", None, "s"), (3, None, None, None), (None, LONG, "aa", None), (None, None, None, None), (4, "other words", "aa", "s")]
#: Names that results, keys and intermediate columns also have.
CLASHING = ["id", "same", "row", "region", "score", "kept", "length", "label", "items", "_group"]


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return df.select("*", *(F.lit(None).cast("string").alias(c) for c in CLASHING))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 0, 1), (4, 1, 0), (4, 1, 0), (None, 1, 1), (3, None, None)], "doc_id long, toxic int, quality int")


@pytest.fixture(scope="module")
def tests(spark):
    return spark.createDataFrame([("a", LONG[:300]), (None, "other words"), ("b", None)], "item_id string, text string")


def test_every_row_gets_a_result(docs, labels, tests):
    results = {
        "toxicity": toxicity.score_toxicity(docs, labels),
        "near duplicates": near_dedup.near_duplicates(docs),
        "repeats": repeats.remove_repeats(docs),
        "overlaps": decontaminate.find_overlaps(docs, tests),
        "languages": language.identify(docs, docs),
        "credentials": secret_scan.find_credentials(docs),
        "quality": quality.score_quality(docs, labels),
        "packing": packing.pack(packing.token_pieces(docs)),
    }
    for name, result in results.items():
        got = sorted((r.doc_id for r in result.collect()), key=str)
        assert got == sorted((r[0] for r in ROWS), key=str), name


def test_documents_without_a_key_are_no_duplicates(docs):
    got = near_dedup.near_duplicates(docs).where("doc_id is null").collect()
    assert [(r.component_id, r.kept) for r in got] == [(None, True)] * 2


def test_pages_without_a_key(spark, tmp_path):
    pages = spark.createDataFrame([(None, None, "<p>"), (1, None, "<p>"), (2, "u", None)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"))
    assert warc.read_archives(spark, str(tmp_path / "warc")).where("complete").count() == 3


def test_vectors_without_a_key_take_no_part(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0).collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 1)]


def test_pipeline_keeps_clean_documents(spark, docs, labels, tests, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.where("toxic = 0").write.parquet(str(tmp_path / "labels.parquet"))
    tests.where("item_id = 'b'").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Document 2 is a near duplicate of 1; documents without a key stay.
    assert sorted((r.doc_id for r in packed), key=str) == [1, 3, 4, None, None]
    repeated = docs.union(docs.where("doc_id = 1"))
    kept = corpus_pipeline.drop_near_duplicates(spark, repeated, str(tmp_path))
    assert kept.columns == docs.columns and kept.where("doc_id = 1").count() == 1 and kept.count() == 5
