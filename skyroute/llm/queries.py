"""The operators applied to the tables of one folder.

Each function takes (spark, folder) and reads ``<folder>/<table>.parquet``. It passes the production
parameters to its operator and derives the columns that its result promises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from . import common_lines, decontaminate, language, near_dedup, neighbours, packing, phrases, quality, repeats, secret_scan, spelling, toxicity, warc
from .samples import fold


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def digest(text: Column) -> Column:
    """SHA-256 of a text in lower-case hexadecimal digits."""
    return F.sha2(text.cast("binary"), 256)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each token piece of each document goes in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(table(spark, folder, "documents"), with_ids=False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the fifth of the documents that is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold("doc_id", 5) == 0
    scored = toxicity.score_toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What WARC archives of all pages hold, read back from the archives."""
    path = config.scratch_path(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), path)
    found = warc.read_archives(spark, path)
    return found.select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "complete",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds."""
    found = decontaminate.find_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        digest(F.array_join("items", ",")).alias("items_sha256"), "contaminated", "longest",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned without the quarter of the documents that is held out."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    found = language.identify(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each kind, and where."""
    found = secret_scan.find_credentials(table(spark, folder, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in secret_scan.BASE]
    return found.select("doc_id", *counts, digest(joined(of(*secret_scan.BASE))).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap in 85 % or more."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of an earlier one, and what remains."""
    return repeats.remove_repeats(table(spark, folder, "documents")).drop("kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without the fifth of the documents that is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold("doc_id", 5) == 0
    scored = quality.score_quality(docs, labels.where(~held_out), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_score", "meta_score")


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the lines that ten documents or more have."""
    found = common_lines.drop_common_lines(table(spark, folder, "documents"), common_from=10)
    return found.select("doc_id", "n_lines", "n_dropped", digest(F.col("kept")).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return phrases.collocations(table(spark, folder, "documents"), longest=3, threshold=10, limit=2000)


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Usual forms of all words of seven letters or more, with one word in 31 a document misspelled."""
    return spelling.spelling_variants(table(spark, folder, "documents"), min_length=7, min_count=2, slip=31)
