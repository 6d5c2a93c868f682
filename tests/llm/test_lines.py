"""Removal of common lines against plain Python. All texts are made up for the tests."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyroute.llm import common_lines

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
TEXTS = [
    None, "", "\n", "\n\n", "Shared line", " shared LINE\t\nown", "own 2\nshared line\r\nshared line\nÉnd", "énd\nénd\n\n",
    "a\nb\nc", "a\nb", "A ", "\x0ba\x0c", "a ", "shared line", "b\n" * 50 + "last", "one long line " * 2000,
]


def by_hand(rows, common_from):
    """Results by row; a document is a pair of key and text."""
    key = lambda line: line.strip("\t\n\x0b\x0c\r ").translate(LOWER)
    holders = defaultdict(set)
    for row in rows:
        for line in (row[1] or "").split("\n"):
            holders[key(line)].add(row)
    common = {k for k, docs in holders.items() if k and len(docs) >= common_from}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in common]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("common_from", [2, 3, 100])
def test_same_as_by_hand(spark, common_from):
    rows = [*enumerate(TEXTS), (4, TEXTS[4]), (None, "a\nmine"), (None, None), (None, "a\nmine")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(3)
    got = common_lines.drop_common_lines(docs, common_from=common_from).collect()
    assert sorted(map(tuple, got), key=repr) == by_hand(rows, common_from)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert common_lines.drop_common_lines(docs).count() == 0


def test_runs_are_compacted_and_forget_nothing(spark):
    runs = common_lines.LineRuns(common_from=4, fanout=2)
    # Line i is in documents 0 to i, one document a batch.
    for doc in range(9):
        runs.add(spark.range(doc, 9).select(F.col("id").alias("hash_a"), F.lit(7).alias("hash_b"), F.lit(doc).alias("doc")))
        assert all(len(level) < 2 for level in runs.levels)
    runs.compact()
    assert {r.hash_a for r in runs.common_lines().collect()} == set(range(3, 9))


def test_plan_is_native(spark):
    docs = spark.createDataFrame([(1, "a\nb")], "doc_id long, text string")
    plan = common_lines.drop_common_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
