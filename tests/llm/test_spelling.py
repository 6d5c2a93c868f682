"""Spelling variants against comparing all words. All texts are made up for the tests."""

import random
import re
import zlib
from collections import Counter

import pytest

from skyroute.llm import spelling

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def neighbours(word, alphabet):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in alphabet)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in alphabet)


def by_hand(rows, min_length, slip):
    counts = Counter()
    for key, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            if slip and h % slip == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= 2}
    alphabet = {c for w in words for c in w}
    near = {w: {x for x in neighbours(w, alphabet) if x in words} - {w} for w in words}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = top if top and words[top] >= 10 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(7)
    stems = ["".join(pick.choice("abÉéo") for _ in range(pick.randint(5, 12))) for _ in range(60)]
    texts = []
    for i in range(400):
        words = [pick.choice(stems[: pick.choice([3, 60])]) for _ in range(40)]
        words = [w[: (k := pick.randrange(len(w)))] + pick.choice(["", "a", "éx"]) + w[k + pick.randint(0, 1) :] if pick.random() < 0.2 else w for w in words]
        texts.append((i, pick.choice([" ", "-", "\n"]).join(words).upper() if i % 9 == 0 else " ".join(words)))
    odd = ["aaaaaaa " * 50 + "aaaaaaaa " * 3, "a" * 1500 + " " + "a" * 1501, "a" * 1500 + " " + "a" * 1501, None, "", "你好你好你好你好 ×÷×÷×÷×"]
    chain = ["chained " * 3000, "chainedx " * 300, "chainedxy " * 30, "chainedxyz " * 3]
    return texts + [(2000 + i, t) for i, t in enumerate(odd + chain)] + [(None, "chained null"), (3, texts[3][1])]


@pytest.mark.parametrize("min_length,slip,short_list", [(7, 31, 20), (4, None, 2)])
def test_same_as_comparing_all(spark, rows, monkeypatch, min_length, slip, short_list):
    monkeypatch.setattr(spelling, "SHORT_LIST", short_list)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string").repartition(4)
    got = spelling.spelling_variants(docs, min_length=min_length, slip=slip).collect()
    want = by_hand(rows, min_length, slip)
    assert sorted(map(tuple, got)) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
