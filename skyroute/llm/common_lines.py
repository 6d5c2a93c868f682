"""Removal of lines that many documents share, with built-in Spark functions only.

Line hashes are kept in sorted runs, as log-structured stores keep their keys: every batch of documents
adds a small run, and runs of one level are merged into one of the next. So a batch costs what it brings,
and old runs are read again only when their level fills up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import save_scratch

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Two independent 64-bit hashes, so that no two of even 10**15 different lines are expected to agree.
HASH = ["hash_a", "hash_b"]


class LineRuns:
    """How many documents hold each line, over all batches added so far.

    A line in ``common_from`` documents or more is common for good: it moves to runs of its own, and later
    batches drop it by an anti-join with them before they add the rest. A level that holds ``fanout`` runs
    is compacted into one run of the next level.
    """

    def __init__(self, common_from: int, fanout: int = 3) -> None:
        self.common_from, self.fanout = common_from, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.common: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Count a batch of lines: ``HASH`` and the columns that tell documents apart."""
        counts = lines.distinct().groupBy(*HASH).agg(F.count(F.lit(1)).alias("docs"))
        if self.common:
            counts = counts.join(self.common_lines(), HASH, "left_anti")
        self._keep(counts, 0)

    def common_lines(self) -> DataFrame:
        """``HASH`` of the lines found common so far; exact after ``compact``."""
        return reduce(DataFrame.union, self.common)

    def compact(self) -> None:
        """Merge all runs into one, so that every common line is known."""
        runs = [run for level in self.levels for run in level]
        self.levels = [[] for _ in self.levels]
        self._keep(self._merged(runs), len(self.levels) - 1)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(*HASH).agg(F.sum("docs").alias("docs"))

    def _keep(self, counts: DataFrame, level: int) -> None:
        run = save_scratch(counts.sortWithinPartitions(*HASH), "line-run")
        self.common.append(run.where(F.col("docs") >= self.common_from).select(*HASH))
        self.levels[level].append(run.where(F.col("docs") < self.common_from))
        if len(self.levels[level]) == self.fanout:
            runs, self.levels[level] = self.levels[level], []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self._keep(self._merged(runs), level + 1)


def line_key(line: Column) -> Column:
    """What makes two lines the same: the text without edge white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, UPPER.lower())


def without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the ascending positions ``dropped``, as the stretches between them."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def drop_common_lines(docs: DataFrame, *, common_from: int = 10, min_length: int = 1, batches: int = 4, key: str = "doc_id") -> DataFrame:
    """Each document without the lines that at least ``common_from`` documents hold.

    Returns ``key``, n_lines, n_dropped and ``kept``, the other lines joined by line breaks. Lines count as
    the same by ``line_key``; those with a key of fewer than ``min_length`` characters always stay. A NULL
    text is one empty line. Rows are told apart by key and text, so that rows without a key take part and
    exact repeats of a row count as one document, yet all get a result.

    Documents enter in ``batches`` of a hash, which bounds what is sorted at once. The text itself is only
    moved to join the places of dropped lines, and not at all when these are few enough to broadcast.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col(key).alias("_key"), text.alias("_text"))
    row = docs.withColumn("_hash", F.xxhash64("_text"))
    lines = row.select("_key", "_hash", F.posexplode(F.split("_text", "\n", -1)).alias("_place", "_line"))
    lines = lines.withColumn("_line", line_key(F.col("_line"))).where(F.length("_line") >= min_length)
    lines = lines.select(
        "_key", "_hash", "_place", F.xxhash64("_line").alias("hash_a"), F.xxhash64(F.lit("b"), "_line").alias("hash_b"),
        F.pmod("_hash", F.lit(batches)).cast("int").alias("_batch"))
    lines = save_scratch(lines, "lines", partition_by="_batch")
    runs = LineRuns(common_from)
    for batch in range(batches):
        runs.add(lines.where(F.col("_batch") == batch).select(*HASH, "_key", "_hash"))
    runs.compact()
    places = lines.join(runs.common_lines(), HASH, "left_semi").groupBy(F.col("_key").alias("_of"), F.col("_hash").alias("_of_hash"))
    places = places.agg(F.sort_array(F.collect_set("_place")).alias("_dropped"))
    found = row.join(places, F.col("_key").eqNullSafe(F.col("_of")) & (F.col("_hash") == F.col("_of_hash")), "left")
    parts = F.split("_text", "\n", -1)
    return found.select(
        F.col("_key").alias(key),
        F.size(parts).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("_dropped").isNull(), F.col("_text")).otherwise(F.array_join(without(parts, F.col("_dropped")), "\n")).alias("kept"),
    )
