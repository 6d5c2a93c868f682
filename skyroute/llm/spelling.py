"""Spelling variants: words of a corpus that differ by one letter, grouped under the most frequent form.

Similar words are found through an index of grams of variable length. A gram grows while it is frequent, so
that lists in the index stay short, and a dictionary of the frequent grams is all that is needed to take a
word apart. One edit changes only the grams that cover it, which bounds how many lists must be read.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import save_scratch
from .text import ODD, mix

LETTERS = regex.compile("[A-Za-zÀ-ÿ]+")
SHORTEST_GRAM = 3

#: At most so many grams of each length can be frequent, whatever the number of words.
DICTIONARY = 200_000

#: Lists of up to this many words are always short enough.
SHORT_LIST = 20

#: Distinct words a task gathers before it passes their counts on.
GATHER = 500_000


def spelled(key: str, word: str, slip: int | None) -> str:
    """``word``, without one letter where its hash within document ``key`` is divisible by ``slip``."""
    if slip:
        h = zlib.crc32(f"{key}:{word}".encode())
        if h % slip == 0:
            at = h % len(word)
            return word[:at] + word[at + 1 :]
    return word


def count_words(min_length: int, slip: int | None) -> Callable:
    """Map task: (word, n) from (key, text), added up as far as words meet in a task."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                # Only A-Z change their case in bytes.
                for word, n in Counter(LETTERS.findall(text.encode().lower().decode())).items():
                    word = spelled(key, word, slip)
                    if len(word) >= min_length:
                        counts[word] += n
                if len(counts) >= GATHER:
                    yield rows(counts)
                    counts.clear()
        if counts:
            yield rows(counts)

    return run


class Grams:
    """Grams of variable length in a column of words.

    A word is read as a ring, closed by an end mark, so that every place starts a gram of any length. The
    gram at a place grows from ``SHORTEST_GRAM`` until it isn't in ``frequent``, or is ``longest`` letters
    long. That depends on the letters within the gram alone: a place keeps its gram in every word that has
    these letters.
    """

    def __init__(self, words: pa.Array, frequent: np.ndarray, longest: int) -> None:
        texts = words.to_pylist()
        self.rings = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        # Each word is followed by the end mark and by its own start, for grams that pass the end.
        letters = np.frombuffer("".join(f"{w}\0{w[: longest - 1]}" for w in texts).encode("utf-32-le"), np.uint32)
        values = mix((letters.astype(np.uint64) + np.uint64(1)) * ODD)
        written = self.rings + np.minimum(self.rings - 1, longest - 1)
        self.first = np.concatenate(([0], np.cumsum(self.rings)))
        self.word = np.repeat(np.arange(len(texts)), self.rings)
        self.place = np.arange(self.first[-1]) - self.first[:-1][self.word]
        at = (np.cumsum(written) - written)[self.word] + self.place
        self.length = np.full(len(at), SHORTEST_GRAM)
        self.gram = np.zeros(len(at), np.uint64)
        base, power = np.uint64(0xD1342543DE82EF95), np.uint64(1)
        growing, sums = np.arange(len(at)), np.zeros(len(at), np.uint64)
        for n in range(1, longest + 1):
            power = power * base
            sums = sums + values[at[growing] + n - 1] * power
            if n >= SHORTEST_GRAM:
                self.length[growing], self.gram[growing] = n, mix(sums)
                if n < longest:
                    still = np.isin(self.gram[growing], frequent)
                    growing, sums = growing[still], sums[still]

    def affected(self) -> np.ndarray:
        """Per word: the most grams that one edit can change, which are those that cover one letter."""
        ring, end = self.rings[self.word], self.place + self.length
        start = self.first[:-1][self.word]
        change = np.zeros(self.first[-1] + 1, np.int64)
        np.add.at(change, start + self.place, 1)
        np.add.at(change, start + np.minimum(end, ring), -1)
        past = end > ring
        np.add.at(change, start[past], 1)
        np.add.at(change, (start + end - ring)[past], -1)
        cover = np.cumsum(change)[:-1]
        cover[self.first[1:] - 1] = 0  # no edit touches the end mark
        return np.maximum.reduceat(cover, self.first[:-1]) if len(self.rings) else cover


def count_grams(length: int, frequent: np.ndarray) -> Callable:
    """Map task: (gram, n) of the grams that are ``length`` letters long with the dictionary so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = Grams(batch["word"], frequent, length)
            found, n = np.unique(grams.gram[grams.length == length], return_counts=True)
            yield pa.record_batch([found.view(np.int64), n.astype(np.int64)], ["gram", "n"])

    return run


def index_words(longest: int, dictionary) -> Callable:
    """Map task: (gram, word, n) for as many grams of each word as must be looked up.

    Two words that are one edit apart share all grams but the affected ones. If a word has a affected
    grams, then one of the shared ones is among the a + 1 first of both words in any common order; rare
    grams come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = dictionary.value
        for batch in batches:
            grams = Grams(batch["word"], frequent, longest)
            common = np.isin(grams.gram, frequent)
            order = np.lexsort((grams.gram, common, grams.word))
            gram, word = grams.gram[order], grams.word[order]
            new = np.ones(len(gram), bool)
            new[1:] = (gram[1:] != gram[:-1]) | (word[1:] != word[:-1])
            gram, word = gram[new], word[new]
            place = np.arange(len(word)) - np.searchsorted(word, word)
            read = place <= grams.affected()[word]
            rows = pa.array(word[read])
            yield pa.record_batch([gram[read].view(np.int64), batch["word"].take(rows), batch["n"].take(rows)], ["gram", "word", "n"])

    return run


def one_edit_apart(words: DataFrame, min_length: int) -> DataFrame:
    """(a, n_a, b, n_b), a before b, of all ``words`` (word, n) that differ by one letter more, less or other.

    Words have at least ``min_length`` letters, which is also the length of the longest grams: then one edit
    leaves at least one gram of every word unchanged, and no pair is missed.
    """
    context = words.sparkSession.sparkContext
    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    long_list = max(SHORT_LIST, places // DICTIONARY)
    frequent = np.zeros(0, np.uint64)
    for length in range(SHORTEST_GRAM, min_length + 1):
        grams = words.mapInArrow(count_grams(length, frequent), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        found = grams.where(F.col("n") > long_list).select("gram").toArrow()["gram"].to_numpy().view(np.uint64)
        frequent = np.union1d(frequent, found)
    index = words.mapInArrow(index_words(min_length, context.broadcast(frequent)), "gram long, word string, n long")
    a, b = (index.select("gram", F.col("word").alias(side), F.col("n").alias(f"n_{side}")) for side in "ab")
    near = (F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b, "gram").where((F.col("a") < F.col("b")) & near).select("a", "n_a", "b", "n_b").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the form that has none itself. Each round doubles the steps taken."""
    steps = save_scratch(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = save_scratch(steps.join(onward, "root", "left"), "roots")
        steps = joined.select("word", F.coalesce("_next", "root").alias("root"))
        if joined.where("_next is not null").isEmpty():
            return steps


def spelling_variants(
    docs: DataFrame, *, min_length: int = 7, min_count: int = 2, dominance: int = 10, slip: int | None = None, key: str = "doc_id"
) -> DataFrame:
    """Every word with its usual form: the most frequent word one edit away, if ``dominance`` times as frequent.

    Words are runs of Latin letters with A-Z in lower case, at least ``min_length`` long, that occur
    ``min_count`` times. Returns word, form (or NULL), root (where following forms ends; the word itself
    without one), n, n_near (words one edit away) and form_n. Ties go to the first form in code-point order.
    NULL texts have no words. ``slip`` adds spelling mistakes for trials: one occurring word in about
    ``slip`` a document loses a letter.
    """
    if min_length < SHORTEST_GRAM:
        raise ValueError(f"words need at least {SHORTEST_GRAM} letters")
    texts = docs.where(F.col("text").isNotNull()).select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), "text")
    words = texts.mapInArrow(count_words(min_length, slip), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = save_scratch(words.where(F.col("n") >= min_count), "words")
    pairs = save_scratch(one_edit_apart(words, min_length), "near-words")
    near = pairs.toDF("word", "n", "other", "other_n").union(pairs.select("b", "n_b", "a", "n_a"))
    best = near.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("top"))
    chosen = -F.col("top.less") >= dominance * F.col("n")
    best = best.select("word", "n_near", F.when(chosen, F.col("top.other")).alias("form"), F.when(chosen, -F.col("top.less")).alias("form_n"))
    best = save_scratch(best, "forms")
    roots = last_forms(best.where("form is not null"))
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
