"""Classifiers on rows that they have not learned from, and on odd rows.

The insults and word lists are made up for the tests.
"""

import random

import pytest

from skyroute.llm import language, quality, toxicity

WORDS = {"aa": "lorem ipsum dolor sit amet tempor magna".split(), "bb": "zwölf große gärten blühen über straßen".split()}


def texts(n, seed):
    pick = random.Random(seed)
    for i in range(n):
        lang = pick.choice(sorted(WORDS))
        sentences = [" ".join(pick.choices(WORDS[lang], k=12)) for _ in range(pick.randint(2, 30))]
        toxic = i % 5 == 0
        if toxic:
            sentences[pick.randrange(len(sentences))] += f" grumbl{pick.randint(100, 999)} you"
        good = i % 3 > 0
        yield i, ". ".join(sentences) if good else " ".join(sentences[0].split()[:1] * 60), lang if good or not toxic else lang, "src", int(toxic and good), int(good)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [*texts(600, 1), (900, None, None, None, 0, 1), (901, "", "aa", None, 0, 0), (902, "123 !", None, "src", 0, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, quality int")
    return df.drop("toxic", "quality"), df.select("doc_id", "toxic", "quality"), {r[0]: r for r in rows}


def test_toxicity_finds_documents_and_sentences(tables):
    docs, labels, rows = tables
    got = toxicity.score_toxicity(docs, labels.where("doc_id < 400")).where("doc_id >= 400").collect()
    assert all((r.score >= 0.5) == bool(rows[r.doc_id][4]) for r in got)
    assert all("grumbl" in s for r in got for s in r.offending)
    assert all(len(r.offending) == 1 for r in got if rows[r.doc_id][4])
    none = toxicity.score_toxicity(docs, labels.where("false"))
    assert none.where("score >= 0.5").count() == 0 and none.count() == len(rows)


def test_long_clean_text_is_not_toxic(spark, tables):
    docs, labels, _ = tables
    long = ". ".join([" ".join(WORDS["aa"])] * 50_000)
    more = docs.union(spark.createDataFrame([(1000, long, "aa", "src"), (1001, long + ". grumbl123 you", "aa", "src")], docs.schema))
    clean, toxic = toxicity.score_toxicity(more, labels).where("doc_id >= 1000").orderBy("doc_id").collect()
    assert clean.score == 0 and not clean.offending
    assert toxic.score >= 0.5 and len(toxic.offending) == 1


def test_language_of_unseen_documents(tables):
    docs, _, rows = tables
    got = {r.doc_id: r for r in language.identify(docs, docs.where("doc_id < 300")).collect()}
    assert sum(got[i].lang_pred == rows[i][2] for i in range(300, 600)) >= 297
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.identify(docs, docs.where("false")).collect()} == {"und"}


def test_quality_of_unseen_documents(tables):
    docs, labels, rows = tables
    got = quality.score_quality(docs, labels.where("doc_id < 300")).where("doc_id between 300 and 599").collect()
    assert sum((r.score >= 0.5) == bool(rows[r.doc_id][5]) for r in got) >= 290
    assert {r.score for r in quality.score_quality(docs, labels.where("quality = 1")).collect()} == {0.5}
