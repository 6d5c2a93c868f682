"""Bounded training samples and held-out rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled(docs: DataFrame, labels: DataFrame, label: str, limit: int, *, key: str = "doc_id", columns: tuple = ()) -> pa.Table:
    """The rows of ``labelled_rows`` as one local table."""
    return labelled_rows(docs, labels, label, limit, key=key, columns=columns).toArrow()


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int, *, key: str = "doc_id", columns: tuple = ()) -> DataFrame:
    """(key, text, columns, label) of up to ``limit`` documents with a label, by key.

    The keys with the smallest hashes are taken, so the sample is spread over all rows and the same
    in every run; only their texts are read out. Rows without text count as empty ones. Of rows that
    repeat a key, the one with the smallest text counts.
    """
    chosen = labels.select(key, label).where(F.col(key).isNotNull() & F.col(label).isNotNull()).dropDuplicates([key])
    chosen = F.broadcast(chosen.orderBy(F.xxhash64(key), key).limit(limit))
    row = F.struct(F.coalesce("text", F.lit("")).alias("text"), *columns).alias("row")
    found = docs.select(key, row).join(chosen.withColumnRenamed(label, "label"), key)
    return found.groupBy(key, "label").agg(F.min("row").alias("row")).select(key, "row.*", "label").orderBy(key)
