"""Find benchmark texts inside training documents with suffix arrays.

Documents are read in shards. Each shard gets a suffix array over its words: the places whose next
words also begin some test suffix, sorted by the words that follow. Every suffix of every test item
is looked up there by binary search, which gives all places where it occurs word for word, and from
neighbouring places the longest match. Words compare by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import save_scratch
from .text import ALPHANUMERIC, Powers, blocks, column_bytes, mix, words

SHARD_BYTES = 4 << 20
#: Words that a place must share with a test suffix to enter a shard's suffix array.
LEAD = 3
_TABLE_BITS = 22


def leads(hashes: np.ndarray, length: int) -> np.ndarray:
    """Table slot of the ``length`` words that start at each word (the last ones take what there is)."""
    rolled = hashes.copy()
    for k in range(1, length):
        rolled[:-k] += hashes[k:] * np.uint64(2 * k + 1)
    return mix(rolled) >> np.uint64(64 - _TABLE_BITS)


def suffix_keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, fill: int = 0) -> np.ndarray:
    """The ``width`` words from each start as byte strings that sort like the words; ``fill`` beyond the end."""
    at = starts[:, None] + np.arange(width)
    keys = np.where(at < ends[:, None], hashes[np.minimum(at, len(hashes) - 1)], np.uint64(fill))
    return np.ascontiguousarray(keys.astype(">u8")).view(f"S{8 * width}").reshape(-1)


class TestSuffixes:
    """The windows of some test items: ``window`` consecutive words, or a whole shorter item."""

    def __init__(self, ids: list, texts: pa.Array, window: int) -> None:
        hashes, at = words(*column_bytes(texts), Powers(), ALPHANUMERIC)
        counts = np.diff(at)
        width = np.minimum(counts, window)
        n = np.where(counts > 0, counts - width + 1, 0)
        self.ids, self.window = ids, window
        self.item = np.repeat(np.arange(len(counts)), n)
        self.start = np.arange(n.sum()) + np.repeat(at[:-1] - np.cumsum(n) + n, n)
        self.width = width[self.item]
        ends = self.start + self.width
        self.low, self.high = (suffix_keys(hashes, self.start, ends, window, fill) if len(hashes) else np.zeros(0, "S8") for fill in (0, (1 << 64) - 1))
        self.lead = {}
        for length in np.unique(np.minimum(self.width, LEAD)).tolist():
            self.lead[length] = np.zeros(1 << _TABLE_BITS, bool)
            self.lead[length][leads(hashes, length)[self.start[np.minimum(self.width, LEAD) == length]]] = True

    def find(self, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words of a shard where test windows start, and the numbers of those windows. ``at``: row offsets."""
        near = np.zeros(len(hashes), bool)
        for length, table in self.lead.items():
            near |= table[leads(hashes, length)]
        places = np.flatnonzero(near)
        if not len(places):
            return places, places
        ends = at[np.searchsorted(at, places, side="right")]
        keys = suffix_keys(hashes, places, ends, self.window)
        order = np.argsort(keys, kind="stable")
        array = keys[order]
        first, last = np.searchsorted(array, self.low, "left"), np.searchsorted(array, self.high, "right")
        found = np.maximum(last - first, 0)
        window = np.repeat(np.arange(len(found)), found)
        return places[order[np.arange(found.sum()) + np.repeat(first - np.cumsum(found) + found, found)]], window


def longest_runs(place: np.ndarray, window: np.ndarray, tests: TestSuffixes, row: np.ndarray, rows: int) -> np.ndarray:
    """Words of the longest match in each row: windows that follow each other in both texts are one match."""
    out = np.zeros(rows, np.int64)
    if len(place):
        order = np.lexsort((place, place - tests.start[window], tests.item[window], row))
        place, window, row = place[order], window[order], row[order]
        gap = np.ones(len(place), bool)
        gap[1:] = (np.diff(place) != 1) | (np.diff(tests.start[window]) != 1) | (np.diff(tests.item[window]) != 0) | (np.diff(row) != 0)
        first = np.flatnonzero(gap)
        np.maximum.at(out, row[first], np.diff(np.append(first, len(place))) - 1 + tests.width[window[first]])
    return out


def find_overlaps(
    docs: DataFrame, tests: DataFrame, *, key: str = "doc_id", item: str = "item_id", window: int = 13,
    one_in: int = 20, test_bytes: int = 64 << 20, carry: bool = False,
) -> DataFrame:
    """Benchmark text in every document: (key, n_words, n_hit, items, longest, contaminated).

    ``n_hit`` counts the words inside any occurrence of ``window`` consecutive words of a test item,
    or of a whole shorter item; ``items`` are the ids of those items as sorted text, ``longest`` the
    words of the longest match. A document is contaminated if at least one word and one in ``one_in``
    of its words are hit. Words are runs of letters, digits and characters beyond ASCII, in lower case.
    NULL and empty texts have no words. Test items without an id mark words but are not named.

    Tests go to all tasks in parts of about ``test_bytes`` bytes of text, one pass over the documents
    for each part. With ``carry``, the first column is the whole document as ``row``.
    """
    size = tests.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).collect()[0]["n"]
    parts = max(1, -(-size // test_bytes))
    tests = tests.select(F.col(item).cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = docs.select(F.struct(*docs.columns).alias("row") if carry else F.col(key), "text")
    name = rows.columns[0]
    rows = rows.select(name, "text", *(F.lit(None).cast(t).alias(c) for c, t in (("hits", "binary"), ("items", "array<string>"), ("longest", "long"))))
    for part in range(parts):
        block = tests.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()
        suffixes = docs.sparkSession.sparkContext.broadcast(TestSuffixes(block.column("id").to_pylist(), block.column("text"), window))
        if part < parts - 1:
            rows = save_scratch(rows.mapInArrow(_marker(suffixes, True), rows.schema), "overlaps")
    counts = [T.StructField(c, T.LongType()) for c in ("n_words", "n_hit")]
    found = rows.mapInArrow(_marker(suffixes, False), T.StructType([rows.schema[name], *counts, rows.schema["items"], rows.schema["longest"]]))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def _marker(suffixes, more: bool):
    """Task that adds one part of the tests to the marks so far; it returns texts and word masks only if ``more`` follow."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests, powers = suffixes.value, Powers()
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            masks, items, longest, counts = [], [], [], []
            for a, b in blocks(offsets, SHARD_BYTES, len(batch)):
                hashes, at = words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], powers, ALPHANUMERIC)
                place, window = tests.find(hashes, at)
                row = np.searchsorted(at, place, side="right") - 1
                cover = np.bincount(place, minlength=len(hashes) + 1) - np.bincount(place + tests.width[window], minlength=len(hashes) + 1)
                hit = np.cumsum(cover[: len(hashes)]) > 0
                named = [set(x or ()) for x in batch.column(3).slice(a, b - a).to_pylist()]
                for r, i in np.unique(np.column_stack((row, tests.item[window])), axis=0).tolist():
                    if tests.ids[i] is not None:
                        named[r].add(tests.ids[i])
                items += [sorted(x) for x in named]
                before = batch.column(4).slice(a, b - a).fill_null(0).to_numpy()
                longest.append(np.maximum(before, longest_runs(place, window, tests, row, b - a)))
                for r, old in enumerate(batch.column(2).slice(a, b - a).to_pylist()):
                    if old:
                        hit[at[r] : at[r + 1]] |= np.unpackbits(np.frombuffer(old, np.uint8), count=at[r + 1] - at[r]).astype(bool)
                    if more:
                        masks.append(np.packbits(hit[at[r] : at[r + 1]]).tobytes())
                total = np.concatenate(([0], np.cumsum(hit)))[at]
                counts.append(np.column_stack((np.diff(at), np.diff(total))))
            items = pa.array(items, pa.list_(pa.string()))
            longest = pa.array(np.concatenate(longest) if longest else np.zeros(0, np.int64))
            if more:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(masks, pa.binary()), items, longest], batch.schema.names)
            else:
                n_words, n_hit = np.concatenate(counts).T if counts else np.zeros((2, 0), np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(n_hit), items, longest], [batch.schema.names[0], "n_words", "n_hit", "items", "longest"])

    return mark
