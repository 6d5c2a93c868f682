"""Turn a folder of raw documents into packed training sequences.

``run`` applies the stages in order. Each writes its result as Parquet to the session's shared folder
and the next one reads that, so a failure costs one stage at most. A stage is a function of
(spark, documents, folder of the other tables); all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.config import save_scratch
from skyroute.llm import decontaminate, near_dedup, packing, secret_scan, toxicity

#: Stands for every credential found.
MASK = "[secret]"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose learned toxicity stays below one half."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.score_toxicity(docs, labels, carry=True).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates: that with the smallest id.

    Of rows that repeat its id any one stays. Documents without an id all stay.
    """
    groups = near_dedup.near_duplicates(docs)
    kept = docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti")
    again = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if again.isEmpty():
        return kept
    return kept.join(again, "doc_id", "left_anti").union(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    tests = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.find_overlaps(docs, tests, carry=True).where("not contaminated").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked and the character counts of changed texts renewed."""
    found = secret_scan.find_credentials(docs, mask=MASK, carry=True)
    changed = F.size("spans") > 0
    renewed = {"text": F.col("masked"), "n_chars": F.length("masked").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return found.select(*(F.when(changed, renewed[c]).otherwise(F.col(f"row.`{c}`")).alias(c) if c in renewed else F.col(f"row.`{c}`") for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences made from ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = save_scratch(stage(spark, docs, folder), name)
    return docs
