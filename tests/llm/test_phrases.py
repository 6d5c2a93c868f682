"""Phrase mining against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from skyroute.llm import phrases

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def by_hand(rows, longest, threshold, cover, limit):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        totals[lang] += 0
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {(lang, p): a for (lang, p), a in counts.items() if len(p) > 1 and a >= threshold}
    covered = Counter()
    for (lang, p), a in frequent.items():
        for n in range(2, len(p)):
            for i in range(len(p) - n + 1):
                covered[lang, p[i : i + n]] = max(covered[lang, p[i : i + n]], a)
    out = []
    for lang in totals:
        found = []
        for (of, p), a in frequent.items():
            if of == lang and 100 * covered[of, p] < cover * a:
                cuts = [(1000000 * a * a // (counts[of, p[:k]] * counts[of, p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), counts[of, p[:k]], counts[of, p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    words = ["New", "york", "city", "é", "Été", "a", "b", "c", "-", "don't"] + [f"w{i}" for i in range(40)]
    texts = []
    for i in range(300):
        text = "".join(pick.choice(words[: pick.choice([5, 50])]) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(pick.choice([0, 1, 60])))
        texts.append((pick.choice(["en", "fr", None]), text + pick.choice(["", "new york city"])))
    return texts + [("en", None), ("de", ""), ("de", "only words here"), ("en", "so so so so " * 3000), ("zz", None)]


@pytest.mark.parametrize("longest,threshold,limit", [(3, 10, 2000), (4, 5, 20), (2, 3, 2000)])
def test_same_as_by_hand(spark, rows, longest, threshold, limit):
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, lang string, text string, n int").repartition(4)
    got = phrases.collocations(docs, longest=longest, threshold=threshold, limit=limit).collect()
    assert sorted(map(tuple, got)) == by_hand(rows, longest, threshold, 50, limit)


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_summary_loses_nothing_frequent():
    """Also when there are far more different keys than counters, whatever the order of merging."""
    random_ = np.random.default_rng(2)
    keys = np.concatenate((random_.integers(0, 1 << 60, 50_000), np.repeat(np.arange(300), random_.integers(1, 60, 300)))).astype(np.uint64)
    random_.shuffle(keys)
    threshold = 20
    summary = phrases.Summary(len(keys) // threshold + 1)
    for part in np.array_split(keys, 97):
        summary.merge(*np.unique(part, return_counts=True))
    exact = dict(zip(*np.unique(keys, return_counts=True)))
    assert 0 < summary.lost < threshold and len(summary.keys) <= summary.capacity
    assert {k for k, n in exact.items() if n >= threshold} <= set(summary.reaching(threshold))
