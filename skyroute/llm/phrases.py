"""Phrases whose words stand together more often than chance, per language.

Counting every n-gram would keep a counter for each, though most occur once. So n-grams are first dealt by
hash over partitions, and each partition keeps a Misra-Gries summary: a fixed number of counters that may
lose rare n-grams but none that is frequent. A second pass over the texts then counts the survivors exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import save_scratch
from .text import FOLDED, Powers, blocks, column_bytes, mix, prefix_hashes, span_hashes, word_spans

#: Bytes that end a piece of text, and bytes that stand in words. A-Z count as a-z.
_BYTES = np.arange(256)
BREAK = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
WORD = ~BREAK & (_BYTES != 0x20) & (_BYTES != 0x09)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

#: The mass of n-grams is measured in this many ranges of their hashes, as a power of two.
SLOT_BITS = 16

#: A partition gets so many ranges that its summary needs about this many counters.
COUNTERS = 250_000

#: Bits of the set that tells later passes which hashes survived, as a power of two. The set never grows;
#: n-grams that share a bit with a survivor only cost time.
SEEN_BITS = 27

#: n-grams a task gathers before it adds up equal ones.
GATHER = 1_000_000


def seen(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are in a set of 64-bit words."""
    at = keys & np.uint64((1 << SEEN_BITS) - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) != 0


def ngrams(batch: pa.RecordBatch, longest: int, frequent: list[np.ndarray], powers: Powers) -> Iterator[tuple]:
    """(length, keys, starts, ends) of the n-grams of up to ``longest`` words, by blocks of documents.

    ``starts`` and ``ends`` are byte places in the batch's text column. An n-gram counts if both n-grams
    within it that are one word shorter are in ``frequent``; a length without such a set counts whole.
    """
    data, offsets = column_bytes(batch["text"])
    languages = np.array([zlib.crc32(x.encode()) for x in batch["lang"].to_pylist()], np.uint64)
    for a, b in blocks(offsets):
        base = int(offsets[a])
        text = data[base : offsets[b]]
        starts, ends, rows = word_spans(text, offsets[a : b + 1] - base, WORD)
        if not len(starts):
            continue
        words = mix(span_hashes(prefix_hashes(text, powers, FOLDED), starts, ends, powers))
        breaks = np.concatenate(([0], np.cumsum(BREAK[text])))
        joined = breaks[starts[1:]] == breaks[ends[:-1]]
        first = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(starts))]
        joined[first - 1] = False
        sums = np.repeat(mix(languages[a:b]), np.diff(rows))
        counts = np.ones(len(starts), bool)
        for n in range(1, longest + 1):
            if n > 1:
                counts = counts[:-1] & counts[1:] & joined[: len(counts) - 1]
            sums = sums[: len(counts)] + words[n - 1 :] * powers.up[n]
            picked = np.flatnonzero(counts)
            keys = mix(sums[picked])
            if n <= len(frequent):
                found = seen(frequent[n - 1], keys)
                counts[picked[~found]] = False
                picked, keys = picked[found], keys[found]
            yield n, keys, base + starts[picked], base + ends[picked + n - 1]


def masses(longest: int) -> Callable:
    """Map task: words of each language (length 0), and n-grams of each length by range of their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers().to(longest + 1)
        total = np.zeros((longest + 1, 1 << SLOT_BITS), np.int64)
        for batch in batches:
            for lang in set(batch["lang"].to_pylist()):
                rows = batch.filter(pa.compute.equal(batch["lang"], lang))
                n = 0
                for length, keys, *_ in ngrams(rows, longest, [], powers):
                    total[length] += np.bincount(keys >> np.uint64(64 - SLOT_BITS), minlength=1 << SLOT_BITS)
                    n += len(keys) if length == 1 else 0
                yield pa.record_batch([[lang], [0], [0], [n]], ["lang", "length", "slot", "n"])
        length, slot = np.nonzero(total)
        yield pa.record_batch([pa.nulls(len(slot), pa.string()), length, slot, total[length, slot]], ["lang", "length", "slot", "n"])

    return run


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[at], np.add.reduceat(counts, at)


def partial_counts(length: int, frequent: list[np.ndarray], part_bits: int) -> Callable:
    """Map task: (part, grams, counts) of the n-grams of one length, equal ones added up as far as they meet.

    A row holds all hashes of a part that were gathered together, 8 bytes each, and their counts in 4 bytes.
    """

    def rows(gathered: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(gathered), return_counts=True)
        part = (keys >> np.uint64(64 - part_bits)) if part_bits else np.zeros(len(keys), np.uint64)
        found, first = np.unique(part, return_index=True)
        pieces = list(zip(first, [*first[1:], len(keys)]))
        grams, counts = ([x[a:b].tobytes() for a, b in pieces] for x in (keys, n.astype(np.uint32)))
        return pa.record_batch([found.astype(np.int32), pa.array(grams, pa.binary()), pa.array(counts, pa.binary())], ["part", "grams", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers().to(length + 1)
        gathered, size = [], 0
        for batch in batches:
            for n, keys, *_ in ngrams(batch, length, frequent, powers):
                if n == length:
                    gathered.append(keys)
                    size += len(keys)
                    if size >= GATHER:
                        yield rows(gathered)
                        gathered, size = [], 0
        if gathered:
            yield rows(gathered)

    return run


class Summary:
    """Misra-Gries summary: at most ``capacity`` counters, each too small by no more than ``lost``.

    Taking the same amount from every counter, until only ``capacity`` are left, removes more than
    ``capacity`` times that amount. So ``lost`` stays below the mass divided by the capacity.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = added_up(np.concatenate((self.keys, keys)), np.concatenate((self.counts, counts)))
        spare = len(self.keys) - self.capacity
        if spare > 0:
            taken = int(np.partition(self.counts, spare - 1)[spare - 1])
            kept = self.counts > taken
            self.keys, self.counts = self.keys[kept], self.counts[kept] - taken
            self.lost += taken

    def reaching(self, threshold: int) -> np.ndarray:
        """Keys that may occur ``threshold`` times or more; those that do are among them."""
        return self.keys[self.counts + self.lost >= threshold]


def survivors(threshold: int, mass: np.ndarray) -> Callable:
    """Reduce task: the grams of one part that its summary can't rule out, from their partial counts."""

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(int(mass[key[0].as_py()]) // threshold + 1)
        gathered, size = [], 0

        def merge() -> None:
            summary.merge(*(np.concatenate(side) for side in zip(*gathered)))

        for batch in batches:
            for grams, counts in zip(batch["grams"], batch["counts"]):
                gathered.append((np.frombuffer(grams.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)))
                size += len(gathered[-1][0])
                if size >= summary.capacity:
                    merge()
                    gathered, size = [], 0
        if gathered:
            merge()
        yield pa.record_batch([summary.reaching(threshold).view(np.int64)], ["gram"])

    return run


def as_bits(grams: DataFrame) -> np.ndarray:
    """The set of ``gram`` hashes as 64-bit words; Spark puts the words together, whatever the number of grams."""
    at = F.col("gram").bitwiseAND(F.lit((1 << SEEN_BITS) - 1))
    words = grams.select(F.shiftright(at, 6).cast("int").alias("at"), F.expr("shiftleft(1L, cast(gram & 63 as int))").alias("bit"))
    words = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (SEEN_BITS - 6), np.uint64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def exact_counts(longest: int, frequent) -> Callable:
    """Map task: (lang, phrase, size, n) of all n-grams in ``frequent`` (a broadcast), equal ones added up per batch."""

    def phrases(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        lengths = ends - starts
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        text = LOWER[data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]]
        return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)])

    def rows(lang: str, data: np.ndarray, gathered: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for size, parts in gathered.items():
            keys, starts, ends = (np.concatenate(side) for side in zip(*parts))
            _, at, n = np.unique(keys, return_index=True, return_counts=True)
            same = [lang] * len(at), [size] * len(at)
            yield pa.record_batch(
                [pa.array(same[0], pa.string()), phrases(data, starts[at], ends[at]).cast(pa.string()), pa.array(same[1], pa.int32()), n.astype(np.int64)],
                ["lang", "phrase", "size", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers().to(longest + 1)
        for whole in batches:
            for lang in set(whole["lang"].to_pylist()):
                batch = whole.filter(pa.compute.equal(whole["lang"], lang))
                data, _ = column_bytes(batch["text"])
                gathered, held = {}, 0
                for size, *found in ngrams(batch, longest, frequent.value, powers):
                    gathered.setdefault(size, []).append(found)
                    held += len(found[0])
                    if held >= GATHER:
                        yield from rows(lang, data, gathered)
                        gathered, held = {}, 0
                yield from rows(lang, data, gathered)

    return run


def frequent_phrases(docs: DataFrame, *, longest: int = 3, threshold: int = 10) -> tuple[DataFrame, DataFrame]:
    """Exact counts (lang, phrase, size, n) of all phrases that occur ``threshold`` times, and words per lang."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    mass = docs.mapInArrow(masses(longest), "lang string, length long, slot long, n long").groupBy("lang", "length", "slot")
    mass = save_scratch(mass.agg(F.sum("n").alias("n")), "masses")
    by_slot = mass.where("length > 0").select("length", "slot", "n").toArrow()
    slots = np.zeros((longest + 1, 1 << SLOT_BITS), np.int64)
    slots[by_slot["length"].to_numpy(), by_slot["slot"].to_numpy()] = by_slot["n"].to_numpy()
    frequent = []
    for length in range(1, longest + 1):
        part_bits = min(SLOT_BITS, (int(slots[length].sum()) // (threshold * COUNTERS)).bit_length())
        partial = docs.mapInArrow(partial_counts(length, frequent, part_bits), "part int, grams binary, counts binary")
        of_part = slots[length].reshape(1 << part_bits, -1).sum(1)
        frequent.append(as_bits(partial.groupBy("part").applyInArrow(survivors(threshold, of_part), "gram long")))
    sets = docs.sparkSession.sparkContext.broadcast(frequent)
    counted = docs.mapInArrow(exact_counts(longest, sets), "lang string, phrase string, size int, n long")
    counted = counted.groupBy("lang", F.regexp_replace("phrase", "[ \t]+", " ").alias("phrase"), "size").agg(F.sum("n").alias("n"))
    return save_scratch(counted.where(F.col("n") >= threshold), "phrases"), mass.where("length = 0").select("lang", "n")


def part_of(phrase: Column, start: Column, size: Column) -> Column:
    """``size`` words of a phrase from word ``start`` (from 0)."""
    return F.array_join(F.slice(F.split(phrase, " "), start + 1, size), " ")


def collocations(docs: DataFrame, *, longest: int = 3, threshold: int = 10, cover_percent: int = 50, limit: int = 2000) -> DataFrame:
    """The ``limit`` strongest phrases of 2 to ``longest`` words in each language.

    Returns lang, rank, phrase, a, l, r, n and score: occurrences of the phrase, of the two parts that explain
    it best, and of all words, and floor(1000000 a a / (l r)). Texts are split at punctuation and line breaks;
    a phrase never crosses them. A-Z count as a-z. A NULL text has no words, a NULL ``lang`` is 'und'.
    A phrase that lies within a longer frequent one goes if that one has ``cover_percent`` of its occurrences.
    """
    found, totals = frequent_phrases(docs, longest=longest, threshold=threshold)
    phrases = found.where("size > 1").withColumnRenamed("n", "a")
    start, size = F.col("_start"), F.col("_size")
    within = phrases.where("size > 2").withColumn("_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    within = within.withColumn("_start", F.explode(F.sequence(F.lit(0), F.col("size") - size)))
    within = within.groupBy("lang", part_of(F.col("phrase"), start, size).alias("phrase")).agg(F.max("a").alias("_longer"))
    kept = phrases.join(within, ["lang", "phrase"], "left").where(F.col("_longer").isNull() | (100 * F.col("_longer") < cover_percent * F.col("a")))
    cuts = kept.drop("_longer").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"_left": part_of(F.col("phrase"), F.lit(0), F.col("k")), "_right": part_of(F.col("phrase"), F.col("k"), F.col("size") - F.col("k"))})
    for side, count in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Decimals of 38 digits hold these products exactly, and "div" rounds down without a detour over fractions.
    wide = {f"_{c}": F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    cuts = cuts.withColumns(wide).withColumn("score", F.expr("(_a * _a * 1000000) div (_l * _r)"))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", place).where(F.col("rank") <= limit)
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
