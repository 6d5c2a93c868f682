"""Text operators against plain Python on small rows.

All texts here are made up for the tests, credentials included.
"""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyroute.llm import components, decontaminate, near_dedup, neighbours, packing, repeats, secret_scan, warc

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
PASSAGE = " ".join(f"word{i * i % 97} und{i}" for i in range(40))
TEXTS = [
    PASSAGE, PASSAGE.upper(), PASSAGE + " tail", "start " + PASSAGE, None, "", " \n\t", "one", "One two", "one two",
    "Te " * 300, "Te " * 290 + "end", "ünï cödé 你好 " * 30, "x" * 49, "x" * 50, "x" * 51, PASSAGE[:200] + " cut here " + PASSAGE[200:],
    "<|endoftext|> in a text", "long " * 6000 + PASSAGE, PASSAGE,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", 0.5) for i, t in enumerate(TEXTS)]
    # Columns named like results must not get in the way.
    return spark.createDataFrame(rows, "doc_id long, text string, items string, score double").repartition(3)


def empty(df):
    return df.where("false")


def test_packing_round_trip(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(packing.token_pieces(docs)).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for p in pieces for x in p.ids] == want
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces[:-1])]).tolist()
        assert all(p.length == 2048 for p in pieces[1:]) and (len(want) > 2048 or len(pieces) == 1)
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in pieces)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) == -(-sum(r.length for r in rows) // 2048)
    assert packing.pack(packing.token_pieces(empty(docs))).count() == 0


def test_very_long_white_space(spark):
    from tokenizers import Tokenizer

    text = " " * 2_000_000 + "a"
    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    rows = packing.token_pieces(spark.createDataFrame([(1, text), (2, "b")], "doc_id long, text string")).orderBy("doc_id", "piece").collect()
    assert [x for r in rows if r.doc_id == 1 for x in r.ids] == [*ids, 0] and len(rows[-1].ids) == 2


def test_fullest_matches_all_subsets():
    random = np.random.default_rng(3)
    for _ in range(30):
        lengths = random.integers(1, 40, 9).tolist()
        sums = {0}
        for x in lengths:
            sums |= {s + x for s in sums}
        used = packing.fullest(60, dict(sorted(Counter(lengths).items(), reverse=True)))
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= 60)
        assert not used - Counter(lengths)


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_hand(texts, size, percent):
    sets, first = [shingles(t, size) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    first[i] = min(first[i], first[j])
    return {i: (len(s), f) for i, (s, f) in enumerate(zip(sets, first))}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, size, percent):
    got = near_dedup.near_duplicates(docs, shingle=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_hand(TEXTS, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(TEXTS)


def test_near_duplicates_in_crowded_regions(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "REGION_ROWS", 5)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(w if i != 5 * n else f"edit{n}" for i, w in enumerate(base)) for n in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_dedup.near_duplicates(df, shingle=3, percent=85).collect()
    assert {r.component_id for r in got} == {0}
    assert near_dedup.near_duplicates(empty(df)).count() == 0


def test_near_duplicates_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "REGION_ROWS", 5)
    random, texts = np.random.default_rng(1), []
    for pair in range(100):
        # Two texts share 3 changes of the template and differ in 5 more each; other texts share none.
        places = random.permutation(np.arange(1, 100))[:13] * 4
        for own in (places[3:8], places[8:]):
            changed = {int(p): f"pair{pair}" for p in places[:3]} | {int(p): f"text{len(texts)}" for p in own}
            texts.append(" ".join(changed.get(i, f"w{i}") for i in range(400)))
    sets = [shingles(t, 3) for t in texts]
    similar = {(i, j) for j in range(200) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])}
    assert similar == {(i, i + 1) for i in range(0, 200, 2)}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_dedup.near_duplicates(df, shingle=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 2 * 2 for i in range(200)}


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(1, 60)] + [(100, 101), (7, 7), (101, 100)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def test_repeats_match_every_string(docs):
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        own, gone = [data[k : k + 50] for k in range(len(data) - 49)], np.zeros(len(data), bool)
        for k, string in enumerate(own):
            if string in seen:
                gone[k : k + 50] = True
        seen.update(own)
        kept = bytes(np.frombuffer(data, "u1")[~gone])
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        row = got[i]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(data), gone.sum(), spans, kept)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeats.remove_repeats(empty(docs)).count() == 0


def overlaps_by_hand(texts, tests, window):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    out = []
    for text in texts:
        words, hit, items = split(text), set(), set()
        for name, test in tests:
            test = split(test)
            n = min(window, len(test))
            for k in range(len(test) - n + 1 if test else 0):
                for i in range(len(words) - n + 1):
                    if words[i : i + n] == test[k : k + n]:
                        hit.update(range(i, i + n))
                        items.add(str(name))
        out.append((len(words), len(hit), sorted(items)))
    return out


@pytest.mark.parametrize("test_bytes", [1 << 20, 200])
def test_overlaps_match_every_window(spark, docs, test_bytes):
    tests = [(1, PASSAGE[50:400]), (10, "one TWO"), (2, None), (3, "..."), (4, "你好"), (5, "one two"), (6, "no such words anywhere"), (5, "one two")]
    got = decontaminate.find_overlaps(docs, spark.createDataFrame(tests, "item_id long, text string"), test_bytes=test_bytes).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == overlaps_by_hand(TEXTS, tests, 13)
    assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in got)
    no_tests = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_overlaps(docs, no_tests).where("contaminated or n_hit > 0").count() == 0


def test_secrets_found_and_masked(spark):
    key = "AKIA" + "Z9" * 8
    weak = "aB3" * 12
    texts = [
        f"é PASSWORD = 'hunter22' and api-key: x", f"id {key} next to {weak} at https://db.example.org/x", f"only {weak} here",
        "token: abc", "password=token:abcdefgh", "f" * 24 + " " + "f" * 23, None, "",
    ]
    rows = secret_scan.find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), mask="#").orderBy("doc_id").collect()
    spans = [[(s.kind, texts[i][s.start : s.end]) for s in r.spans] for i, r in enumerate(rows)]
    assert spans[0] == [("assign", "PASSWORD = 'hunter22")]
    assert spans[1] == [("access", key), ("mixed", weak), ("endpoint", "https://db.example.org/x")]
    assert spans[2:] == [[], [], [], [("hex", "f" * 24)], [], []]
    assert rows[0].masked == "é #' and api-key: x" and rows[6].masked is None and rows[3].masked == texts[3]


@pytest.mark.parametrize("sign", ["=", " = "])
def test_usual_credential_file(spark, sign):
    key, secret = "AKIA" + "Q7" * 8, "wJ4/r" * 8  # made up for the test
    text = f"[default]\naws_access_key_id{sign}{key}\naws_secret_access_key{sign}{secret}\n"
    row = secret_scan.find_credentials(spark.createDataFrame([(1, text)], "doc_id long, text string"), mask="#").first()
    assert [(s.kind, text[s.start : s.end]) for s in row.spans] == [("access", key), ("mixed", secret)]
    assert row.masked == f"[default]\naws_access_key_id{sign}#\naws_secret_access_key{sign}#\n"


def test_tokens_and_addresses_complete_each_other(spark):
    token, url = "aB3" * 12, "https://db.example.org/x"
    texts = [
        f"{url} with {token}", f"{token} for {url}", f"password=hunter22 {token} {url}", f"{token} {'far ' * 60}{url}",
        f"see https://example.org/{token}/{token} only", f"postgres://me:{token}@db.example.org/x", f"{url} only",
    ]
    rows = secret_scan.find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    spans = [[(s.kind, texts[i][s.start : s.end]) for s in r.spans] for i, r in enumerate(rows)]
    assert spans == [
        [("endpoint", url), ("mixed", token)], [("mixed", token), ("endpoint", url)], [("assign", "password=hunter22"), ("mixed", token), ("endpoint", url)],
        [], [], [("endpoint", texts[5]), ("mixed", token)], [],
    ]


@pytest.mark.parametrize("segment_bytes", [97, 8192])
def test_archives_round_trip(spark, tmp_path, segment_bytes):
    pages = [(5, "u5", "<p>same</p>"), (2, "u2", "<p>same</p>"), (9, "u\n9", "x" * 9000 + "\r\n\r\nWARC/1.1\r\n"), (7, None, None), (8, "u8", ""), (2, "u2", "<p>same</p>")]
    path = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, segment_bytes=segment_bytes)
    got = sorted((int(r.key), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.complete) for r in warc.read_archives(spark, path).collect())
    digest = lambda t: warc.sha1_base32((t or "").encode())
    same = digest("<p>same</p>")
    assert got == [
        (2, "response", None, 11, same, True), (2, "response", None, 11, same, True), (5, "revisit", "2", 11, same, True),
        (7, "response", None, 0, digest(""), True), (8, "revisit", "7", 0, digest(""), True), (9, "response", None, 9014, digest(pages[2][2]), True),
    ]


def test_damaged_chunks_are_noticed():
    framed = warc.chunked(b"abc" * 5000)
    assert warc.unchunked(framed) == b"abc" * 5000
    assert warc.unchunked(framed[:-9]) is None and warc.unchunked(b"zz") is None


@pytest.mark.parametrize("factor, least", [(1.0, 1.0), (0.9, 0.9)])
def test_neighbours_match_all_pairs(spark, factor, least):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(3000, 16)).astype(np.float32) * random.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    vectors[100:160] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [None] + [1.0] * 15), (5060, [float("nan")] * 16), (5080, [1.0]), (20, vectors[20].tolist())]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=20, factor=factor, shard_rows=1100, block_rows=70).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    exact, found = vectors.astype(float), 0
    assert sorted(got) == list(range(0, 3000, 20))
    for q, near in got.items():
        score = (exact * exact[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:20]
        found += len(set(best) & {i for i, _ in near})
        assert len(near) == 20 and np.allclose([s for _, s in near], score[[i for i, _ in near]])
        if factor == 1:
            assert [i for i, _ in near] == best
    assert found >= least * 20 * len(got)


@pytest.mark.parametrize("kind", ["one-hot", "binary", "one long", "all lengths"])
def test_neighbours_with_ties_and_long_vectors(kind):
    random = np.random.default_rng(6)
    vectors = {
        "one-hot": lambda: np.eye(200)[random.permutation(1400) % 200],
        "binary": lambda: (random.random((3000, 12)) < 0.4).astype(float),
        "one long": lambda: random.normal(size=(2000, 8)) * np.where(np.arange(2000) == 700, 1e9, 1)[:, None],
        "all lengths": lambda: random.normal(size=(2000, 8)) * 10.0 ** random.uniform(-100, 100, 2000)[:, None],
    }[kind]()
    vectors = vectors[vectors.any(axis=1)]
    ids = random.permutation(len(vectors))
    asked = np.flatnonzero(ids % 20 == 0)
    q, found, score = neighbours.search_shard(ids, vectors, ids[asked], vectors[asked], 20, 1.0)
    for n, row in enumerate(asked):
        every = np.sum(vectors * vectors[row], axis=1)
        best = [i for i in ids[np.lexsort((ids, -every))] if i != ids[row]][:20]
        assert found[q == n].tolist() == best


def test_sorted_orders_are_cut_into_regions_by_common_prefix():
    pick = np.random.default_rng(5)
    rows = sorted(tuple(int(x) for x in pick.choice(3, 8, p=(0.8, 0.1, 0.1))) for _ in range(400))
    shared = [0] + [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), 8) for a, b in zip(rows, rows[1:])]
    shared = np.array([n if n >= near_dedup.SHARED else 0 for n in shared])
    starts, ends, crowded = near_dedup.cut(shared, 20)
    found = {(a, b) for s, e in zip(starts, ends) for a in range(s, e) for b in range(a + 1, e)}
    assert (ends - starts).max() <= 21 and crowded.any() and not crowded.all()
    for a in range(len(rows)):
        for b in range(a + 1, len(rows)):
            if rows[a][: near_dedup.SHARED] == rows[b][: near_dedup.SHARED]:
                assert (a, b) in found or (crowded[a] and crowded[b])
            else:
                assert (a, b) not in found
