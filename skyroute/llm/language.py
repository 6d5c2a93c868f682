"""Language of texts from averaged subword embeddings and a linear softmax.

Every run of ``GRAM`` bytes is a hashed subword with a small embedding. The mean over a whole text
goes through a linear softmax; embeddings and softmax are trained together by stochastic gradient
descent. As the mean is linear, scoring looks up each subword's share of the class scores directly.
A temperature fitted on documents kept out of training makes the probabilities honest, and a
threshold from the same documents marks answers too doubtful to be accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .samples import labelled
from .text import ALPHANUMERIC, FOLDED, blocks, column_bytes, mix

GRAM = 3
BITS = 15
WIDTH = 16
UNKNOWN = "und"

_ASCII_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def subwords(data: np.ndarray) -> np.ndarray:
    """Bucket of the ``GRAM`` bytes that start at each byte (the last ones wrap to nothing)."""
    values = np.where(ALPHANUMERIC, FOLDED, np.uint64(1))[data]
    rolled = values.copy()
    for k in range(1, GRAM):
        rolled[:-k] += values[k:] * np.uint64(2 * k + 1)
    return (mix(rolled) >> np.uint64(64 - BITS)).astype(np.int32)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each subword bucket in every text."""
    out = np.zeros((len(offsets) - 1, 1 << BITS), np.float32)
    for row, (a, b) in enumerate(zip(offsets, offsets[1:])):
        if b > a:
            out[row] = np.bincount(subwords(data[a:b]), minlength=1 << BITS) / (b - a)
    return out


def fit(texts: pa.Array, classes: np.ndarray, count: int, *, epochs: int = 12, rate: float = 2.0, batch: int = 32, seed: int = 1) -> tuple[np.ndarray, float]:
    """Class scores of each subword bucket, scaled so that their softmax is calibrated, and the least probability to accept."""
    data, offsets = column_bytes(texts)
    random = np.random.default_rng(seed)
    order = random.permutation(len(classes))
    kept_out, order = order[: len(order) // 5], order[len(order) // 5 :]
    embedding = random.normal(0, 1 / WIDTH, (1 << BITS, WIDTH)).astype(np.float32)
    head = np.zeros((WIDTH, count), np.float32)
    gather = lambda rows: np.concatenate([shares(data, offsets[r : r + 2]) for r in rows])
    for epoch in range(epochs):
        for i in range(0, len(order), batch):
            rows = order[i : i + batch]
            x = gather(rows) * np.float32(32)
            mean = x @ embedding
            error = softmax(mean @ head)
            error[np.arange(len(rows)), classes[rows]] -= 1
            error *= rate * (1 - epoch / epochs) / len(rows)
            used = np.flatnonzero(x.any(axis=0))
            step = x[:, used].T @ (error @ head.T)
            head -= mean.T @ error
            embedding[used] -= step
        random.shuffle(order)
    scores = np.float32(32) * (embedding @ head)
    if not len(kept_out):
        return scores, 0.0
    raw = np.concatenate([shares(data, offsets[r : r + 2]) @ scores for r in kept_out])
    right = classes[kept_out]
    scales = 2.0 ** np.arange(-4, 4.25, 0.25)
    doubt = 1 / (len(right) + 2)  # no errors among n documents do not prove that there are none
    logs = [np.log(np.maximum(softmax(raw * s), 1e-12)) for s in scales]
    losses = [-((1 - doubt) * x[np.arange(len(right)), right] + doubt * x.mean(axis=1)).mean() for x in logs]
    best = scales[int(np.argmin(losses))]
    chance = softmax(raw * best)
    wrong = chance.max(axis=1)[chance.argmax(axis=1) != right]
    return (scores * np.float32(best)), float(np.quantile(wrong, 0.9)) if len(wrong) else 0.5


def identify(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", label: str = "lang", sample_docs: int = 3000) -> DataFrame:
    """Language of every text: (key, lang_pred, score, accepted).

    ``labels`` gives the language of some documents by key; up to ``sample_docs`` of them train the
    model. ``score`` is the calibrated probability of ``lang_pred``, and ``accepted`` tells whether it
    reaches the learned threshold. A text that is NULL or has no letter is ``und`` with score 0, and so
    is every text if nothing is labelled.
    """
    sample = labelled(docs, labels, label, sample_docs, key=key)
    names, classes = np.unique(np.array(sample.column("label").to_pylist(), dtype=str), return_inverse=True)
    names = [str(n) for n in names]
    model = docs.sparkSession.sparkContext.broadcast(fit(sample.column("text"), classes, len(names)) if names else None)
    fields = [docs.schema[key], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            best, score, known, least = np.zeros(len(batch), int), np.zeros(len(batch)), np.zeros(len(batch), bool), 0.0
            for a, b in blocks(offsets) if model.value else ():
                scores, least = model.value
                own, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                full = np.flatnonzero(np.diff(at))
                if not len(full):
                    continue
                buckets = subwords(own)
                raw = np.stack([np.add.reduceat(column[buckets], at[full], dtype=np.float64) for column in np.ascontiguousarray(scores.T)], axis=1)
                chance = softmax(raw / np.diff(at)[full, None])
                letters = np.add.reduceat(_ASCII_LETTER[own], at[full], dtype=np.int64) > 0
                for i in np.flatnonzero(~letters):
                    letters[i] = any(map(str.isalpha, own[at[full[i]] : at[full[i] + 1]].tobytes().decode("utf-8", "replace")))
                best[a + full], score[a + full], known[a + full] = chance.argmax(axis=1), np.where(letters, chance.max(axis=1), 0), letters
            guess = [names[i] if k else UNKNOWN for i, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(guess, pa.string()), pa.array(score), pa.array(known & (score >= least))], [f.name for f in fields])

    return docs.select(key, "text").mapInArrow(predict, T.StructType(fields))
