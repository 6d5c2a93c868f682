"""Toxicity by multiple-instance learning: documents carry labels, sentences get scores.

A sentence's score comes from its words and word beginnings. A document is toxic if any sentence is,
so its score combines them by noisy-or: one minus the product of the sentences' chances of being
clean. The weights are fitted to document labels through that formula, which makes single sentences
carry the blame; those scoring 0.5 or more are returned as the offending ones. Weights are never
negative: clean sentences cannot outweigh a toxic one. What a sentence adds is measured from one without
learned signs, so text without them scores 0 at any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .samples import labelled
from .text import ALPHANUMERIC, FOLDED, Powers, blocks, column_bytes, mix, prefix_hashes, span_hashes, word_spans

BITS = 22
#: Lengths in bytes of the word beginnings that count as features, besides whole words.
BEGINNINGS = (4, 5, 6, 7, 8)

_BREAK = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def sentence_features(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple[np.ndarray, ...]:
    """Features of each word (a row of buckets, 0 for none), sentence offsets into the words, row offsets into the sentences, and the sentences' first and last byte."""
    starts, ends, at = word_spans(data, offsets, ALPHANUMERIC)
    prefix = prefix_hashes(data, powers, FOLDED)
    buckets = np.zeros((len(starts), len(BEGINNINGS) + 1), np.int32)
    for column, length in enumerate((None, *BEGINNINGS)):
        rows = np.arange(len(starts)) if length is None else np.flatnonzero(ends - starts > length)
        until = ends if length is None else starts[rows] + length
        hashes = span_hashes(prefix, starts[rows], until, powers) + np.uint64(length or 0)
        buckets[rows, column] = np.maximum(1, mix(hashes) >> np.uint64(64 - BITS))
    breaks = _BREAK[data].astype(np.int32)
    number = np.cumsum(breaks)[starts] if len(starts) else np.zeros(0, np.int32)
    new = np.ones(len(starts), bool)
    new[1:] = number[1:] != number[:-1]
    new[at[:-1][at[:-1] < len(starts)]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return buckets, first, np.searchsorted(first, at), starts[first], ends[last]


def softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def evidence(score: np.ndarray, bias: float) -> np.ndarray:
    """What sentences add to the noisy-or, as -log of the chance of being clean: 0 for those without signs, which score ``bias``."""
    return softplus(score) - softplus(bias)


def fit(texts: pa.Array, toxic: np.ndarray, *, rounds: int = 300, penalty: float = 2e-4) -> tuple[np.ndarray, float]:
    """Weights by feature bucket and the score of a sentence without signs.

    Features are first screened: only those much more frequent in toxic documents than in others
    take part. Their weights follow by projected gradient steps with an L1 penalty.
    """
    data, offsets = column_bytes(texts)
    powers = Powers()
    seen = np.zeros((2, 1 << BITS), np.int32)
    parts = []
    for a, b in blocks(offsets):
        buckets, first, rows, *_ = sentence_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], powers)
        counts = np.diff(np.append(first, len(buckets)))
        sentence = np.repeat(np.arange(len(first)), counts)
        document = np.repeat(np.arange(a, b), np.diff(rows))
        once = np.unique((document[sentence][:, None].astype(np.int64) << BITS) | buckets)
        labels = toxic[once >> BITS]
        for y in (0, 1):
            seen[y] += np.bincount(once[labels == y] & ((1 << BITS) - 1), minlength=1 << BITS).astype(np.int32)
        parts.append((a, b))
    share = max(toxic.mean(), 1 / max(2, len(toxic)))
    total = seen.sum(axis=0)
    sure = (seen[1] - share * total) / np.sqrt(np.maximum(total, 1) * share * (1 - share) + 1e-9)
    sure[0] = 0
    kept = np.flatnonzero((seen[1] >= 3) & (sure > 4))
    place = np.full(1 << BITS, -1, np.int32)
    place[kept] = np.arange(len(kept))
    found, sentence_at, owner, made = [], [], [], 0
    for a, b in parts:
        buckets, first, rows, *_ = sentence_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], powers)
        sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(buckets))))
        word, column = np.nonzero(place[buckets] >= 0)
        found.append(place[buckets[word, column]])
        sentence_at.append(sentence[word] + made)
        owner.append(np.repeat(np.arange(a, b), np.diff(rows)))
        made += len(first)
    found, sentence_at, owner = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found, sentence_at, owner))
    weights, bias = np.full(len(kept), 0.5), -7.0
    moment, speed = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    n = max(1, len(toxic))
    for step in range(1, rounds + 1):
        score = bias + np.bincount(sentence_at, weights[found], made)
        total = np.bincount(owner, evidence(score, bias), n)
        pull = np.where(toxic == 1, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0) / n
        slope = pull[owner] * sigmoid(score)
        gradient = np.append(np.bincount(found, slope[sentence_at], len(kept)) + penalty, (slope - pull[owner] * sigmoid(bias)).sum())
        moment = 0.9 * moment + 0.1 * gradient
        speed = 0.99 * speed + 0.01 * gradient**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
        weights, bias = np.maximum(0, weights - move[:-1]), min(-3.0, bias - move[-1])
    dense = np.zeros(1 << BITS, np.float32)
    dense[kept] = weights
    return dense, float(bias)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", label: str = "toxic", sample_docs: int = 12_000, carry: bool = False
) -> DataFrame:
    """Toxicity of every document: (key, score, offending), or with ``carry`` its whole ``row`` instead of the key.

    ``score`` lies between 0 and 1; ``offending`` holds the sentences that score 0.5 or more. NULL
    and empty texts score 0. Weights are learned from the texts of up to ``sample_docs`` documents
    that ``labels`` marks 0 or 1 in column ``label``; without such documents every score is 0.
    """
    sample = labelled(docs, labels, label, sample_docs, key=key)
    marks = (sample.column("label").to_numpy() == 1).astype(np.int64)
    weights, bias = fit(sample.column("text"), marks) if marks.any() else (np.zeros(1 << BITS, np.float32), -40.0)
    model = docs.sparkSession.sparkContext.broadcast((weights, bias))
    fields = [T.StructField("row", docs.schema) if carry else docs.schema[key], T.StructField("score", T.DoubleType()), T.StructField("offending", T.ArrayType(T.StringType()))]
    row = F.struct(*docs.columns).alias("row") if carry else F.col(key)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        powers = Powers()
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            scores, offending = np.zeros(len(batch)), [[] for _ in range(len(batch))]
            for a, b in blocks(offsets):
                own = data[offsets[a] : offsets[b]]
                buckets, first, rows, start, end = sentence_features(own, offsets[a : b + 1] - offsets[a], powers)
                if not len(first):
                    continue
                found = evidence(bias + np.add.reduceat(weights[buckets].sum(axis=1, dtype=np.float64), first), bias)
                owner = np.repeat(np.arange(b - a), np.diff(rows))
                scores[a:b] = -np.expm1(-np.bincount(owner, found, b - a))
                for s in np.flatnonzero(found >= np.log(2)):
                    offending[a + owner[s]].append(own[start[s] : end[s]].tobytes().decode("utf-8", "replace"))
            columns = [batch.column(0), pa.array(scores), pa.array(offending, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return docs.select(row, "text").mapInArrow(score, T.StructType(fields))
