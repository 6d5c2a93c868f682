"""Document quality by co-training two classifiers on separate views.

One view is the text's words, the other its metadata: source, language, length and layout. Each starts
from the labelled documents. In every round, each view scores all unlabelled documents and hands those
it is surest about to the other, so that each learns from what only its partner can see. Their scores
are calibrated on labelled documents kept out of training and combined for all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import save_scratch
from .samples import labelled_rows
from .text import NOT_SPACE, Powers, blocks, column_bytes, words

WORD_BITS = 11
META = 256

_LINE, _DIGIT, _PUNCTUATION = (np.isin(np.arange(256), [*chars]) for chars in (b"\n", b"0123456789", b"!#$%&*+/<=>?@[]^_{|}~"))


def text_view(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> np.ndarray:
    """Root of the share of each hashed word among the words of each text."""
    hashes, at = words(data, offsets, powers, NOT_SPACE)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    slot = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    counts = np.bincount((row << WORD_BITS) | slot, minlength=(len(at) - 1) << WORD_BITS).reshape(-1, 1 << WORD_BITS)
    return np.sqrt(counts / np.maximum(1, np.diff(at))[:, None], dtype=np.float32)


def meta_view(data: np.ndarray, offsets: np.ndarray, sources: list, langs: list) -> np.ndarray:
    """Flags for the hashed source and language, and for ranges of length, line length, digits and symbols."""
    size = np.diff(offsets)
    count = lambda kind: np.diff(np.concatenate(([0], np.cumsum(kind[data])))[offsets])
    level = lambda x, top: np.clip(x, 0, top).astype(int)
    bands = [
        level(2 * np.log2(size + 1), 47), 48 + level(2 * np.log2(size / (count(_LINE) + 1) + 1), 31),
        80 + level(40 * np.sqrt(count(_DIGIT) / np.maximum(1, size)), 15), 96 + level(40 * np.sqrt(count(_PUNCTUATION) / np.maximum(1, size)), 31),
        [128 + zlib.crc32(str(s).encode()) % 96 for s in sources], [224 + zlib.crc32(str(x).encode()) % 32 for x in langs],
    ]
    out = np.zeros((len(size), META), np.float32)
    for band in bands:
        out[np.arange(len(size)), band] = 1
    return out


def logistic(x: np.ndarray, y: np.ndarray, *, ridge: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights and, last, the constant of a ridge-penalised logistic regression."""
    weights, moment, speed = (np.zeros(x.shape[1] + 1) for _ in range(3))
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ weights[:-1].astype(x.dtype) + weights[-1], -40, 40))) - y
        gradient = np.append(x.T @ error.astype(x.dtype) / len(y) + ridge * weights[:-1], error.mean())
        moment, speed = 0.9 * moment + 0.1 * gradient, 0.99 * speed + 0.01 * gradient**2
        weights -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return weights


def margin(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1].astype(x.dtype) + weights[-1]


def features(rows: DataFrame) -> pa.Table:
    """(label, and for each view the columns and values that are not 0) of ``rows`` (key, text, source, lang, label).

    Texts stay in the tasks; a row of the result has at most 14 kB, however long its text.
    """
    names = ["text_columns", "text_values", "meta_columns", "meta_values"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for a, b in blocks(offsets, rows=256):
                own, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                views = text_view(own, at, powers), meta_view(own, at, *(batch.column(c).slice(a, b - a).to_pylist() for c in (2, 3)))
                found = [batch.column(4).slice(a, b - a).cast(pa.float64())]
                for view in views:
                    used = [np.flatnonzero(row) for row in view]
                    found += [pa.array([u.astype(np.uint16).tobytes() for u in used], pa.binary()), pa.array([row[u].tobytes() for row, u in zip(view, used)], pa.binary())]
                yield pa.RecordBatch.from_arrays(found, ["label", *names])

    return rows.mapInArrow(run, "label double, " + ", ".join(f"{n} binary" for n in names)).toArrow()


def dense(table: pa.Table, view: int, rows: np.ndarray, more: pa.Table | None = None) -> np.ndarray:
    """One view of the given ``rows`` of ``features``, followed by all rows of ``more``."""
    parts = [table.take(pa.array(rows)), *([more] if more else [])]
    out = np.zeros((sum(map(len, parts)), (1 << WORD_BITS, META)[view]), np.float32)
    at = 0
    for part in parts:
        for used, values in zip(part.column(1 + 2 * view), part.column(2 + 2 * view)):
            out[at, np.frombuffer(used.as_py(), np.uint16)] = np.frombuffer(values.as_py(), np.float32)
            at += 1
    return out


def margins(docs: DataFrame, models: list[np.ndarray], *, key: str, columns: tuple) -> DataFrame:
    """(key, text_margin, meta_margin): how far each view puts each document on the good side."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    names = ["text_margin", "meta_margin"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            out = np.zeros((2, len(batch)))
            data, offsets = column_bytes(batch.column(1))
            for a, b in blocks(offsets, rows=256):
                own, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                views = text_view(own, at, powers), meta_view(own, at, *(batch.column(c).slice(a, b - a).to_pylist() for c in (2, 3)))
                out[:, a:b] = [margin(v, m) for v, m in zip(views, shared.value)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, out)], [key, *names])

    return docs.select(key, "text", *columns).mapInArrow(run, T.StructType([docs.schema[key], *(T.StructField(n, T.DoubleType()) for n in names)]))


def surest(scored: DataFrame, view: str, *, key: str, passed: int, sure: float) -> DataFrame:
    """(key, label): up to ``passed`` documents on each side about which ``view`` is surest."""
    good = scored.where(F.col(view) >= sure).orderBy(F.desc(view), key).limit(passed).select(key, F.lit(1).alias("label"))
    bad = scored.where(F.col(view) <= -sure).orderBy(view, key).limit(passed).select(key, F.lit(0).alias("label"))
    return good.union(bad)


def cotrain(
    sample: pa.Table, docs: DataFrame, marked: DataFrame, *, key: str, columns: tuple, rounds: int = 3, passed: int = 500, sure: float = 3.0
) -> tuple[list[np.ndarray], np.ndarray] | None:
    """Weights of both views and of their combination; None without labels of both kinds.

    In round r each view passes on up to r * ``passed`` documents of either side, chosen from all
    ``docs`` whose key is not in ``marked``, if their margin is ``sure`` or more. Only keys and margins
    are shuffled, not texts.
    """
    y = sample.column("label").to_numpy()
    if len(np.unique(y)) < 2:
        return None
    every = np.arange(len(y))
    kept_out, train = every[::4], np.setdiff1d(every, every[::4])
    if len(np.unique(y[train])) < 2 or len(np.unique(y[kept_out])) < 2:
        kept_out = train = every
    models = [logistic(dense(sample, view, train), y[train]) for view in (0, 1)]
    for round_ in range(1, rounds + 1):
        scored = save_scratch(margins(docs, models, key=key, columns=columns).join(marked, key, "left_anti"), "margins")
        models = []
        for view, partner in enumerate(("meta_margin", "text_margin")):
            chosen = surest(scored, partner, key=key, passed=round_ * passed, sure=sure)
            taught = features(labelled_rows(docs, chosen, "label", 2 * round_ * passed, key=key, columns=columns))
            models.append(logistic(dense(sample, view, train, taught), np.append(y[train], taught.column("label").to_numpy())))
    both = np.column_stack([margin(dense(sample, view, kept_out), m) for view, m in enumerate(models)]).astype(np.float64)
    return models, logistic(both, y[kept_out], ridge=1e-2)


def score_quality(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", label: str = "quality", sample_docs: int = 4000, learn_from: Column | None = None
) -> DataFrame:
    """Chance that each document is good: (key, score, text_score, meta_score), all between 0 and 1.

    ``labels`` marks documents 1 for good and 0 for bad in column ``label``; up to ``sample_docs`` of
    them train the model, together with documents without a label that the views pass on to each
    other. ``learn_from``, a condition on ``docs``, keeps the others out of training. NULL texts count
    as empty ones, and missing metadata is a value of its own. Without labels of both kinds every score
    is 0.5.
    """
    columns = ("source", "lang")
    taught = docs if learn_from is None else docs.where(learn_from)
    sample = features(labelled_rows(taught, labels, label, sample_docs, key=key, columns=columns))
    model = cotrain(sample, taught, labels.where(F.col(label).isNotNull()).select(key), key=key, columns=columns)
    names = ["score", "text_score", "meta_score"]
    if model is None:
        return docs.select(key, *(F.lit(0.5).alias(n) for n in names))
    views, (text, meta, constant) = model[0], model[1].tolist()
    chance = lambda x: 1 / (1 + F.exp(-x))
    both = F.col("text_margin") * text + F.col("meta_margin") * meta + constant
    found = margins(docs, views, key=key, columns=columns)
    return found.select(key, *(chance(x).alias(n) for n, x in zip(names, (both, F.col("text_margin"), F.col("meta_margin")))))
