"""Phrases, shards and ranked search on small built tables with odd rows, against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ledgerlake.llm import phrases, ranked_search, sharding

DOCS = "doc_id long, text string, lang string, score string, rank int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts):
    """Documents in two languages and none, with columns whose names clash with outputs."""
    return spark.createDataFrame([(i, t, ["en", "fr", None][i % 3], "x", i) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    known = ["Ana", "bo", "ci", "dü", "e7", "of", "the", "漢字", "x-y", "zed"]
    line = lambda n: "".join(r.choices(known, range(10, 0, -1))[0] + r.choices([" ", "\t ", ", ", ".\n", "; "], [9, 1, 1, 1, 1])[0] for _ in range(n))
    return [None, "", " . ", "bo", *[line(r.randint(1, 60)) for _ in range(60)], *["new york city hall"] * 15, "of the " * 3000]


def phrase_table(rows, top, least=10, inside=50):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            w = re.findall("[^ \t]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    out = set()
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        within = lambda p: any(len(q) == 3 > len(p) and p in (q[:2], q[1:]) and 100 * b >= inside * found[p] for q, b in found.items())
        cuts = {p: min((1_000_000 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p))) for p, a in found.items() if not within(p)}
        order = sorted(cuts, key=lambda p: (-cuts[p][0], -c[p], " ".join(p).encode()))
        n = sum(a for p, a in c.items() if len(p) == 1)
        out |= {(lang, i, " ".join(p), c[p], c[p[: cuts[p][1]]], c[p[cuts[p][1] :]], n, cuts[p][0]) for i, p in enumerate(order[:top], 1)}
    return out


@pytest.mark.parametrize("top", [3, 2000])
def test_phrases_equal_brute_force(spark, texts, top):
    docs = documents(spark, texts)
    got = [tuple(r) for r in phrases.bound_phrases(docs, phrases.Settings(top=top)).collect()]
    assert len(got) == len(set(got)) and set(got) == phrase_table([(r.lang, r.text) for r in docs.collect()], top)


def test_no_documents_have_no_phrases(spark, texts):
    assert phrases.bound_phrases(documents(spark, texts).limit(0)).count() == 0


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 700_000_000_003, 900_000_000_007, 800_000_000_011
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases.score("a", "l", "r")).first()
    assert row[0] == 1_000_000 * a * a // (l * r)


def ranking(docs, items, top=50):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    held = [(i, c, sum(c.values())) for i, t in docs if (c := Counter(terms(t)))]
    many, total, df = len(held), sum(n for *_, n in held), Counter(t for _, c, _ in held for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c, n in held:
            m = 50 + 50 * n * many // total
            part = lambda t: math.floor(1000 * math.log((2 * many + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            scores.append((-sum(part(t) for t in set(terms(text)) if t in c), i))
        out |= {(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top], 1) if s < 0}
    return out


@pytest.mark.parametrize("settings", [ranked_search.Settings(), ranked_search.Settings(top=4, block_terms=5, tree_terms=40)])
def test_ranked_search_equals_brute_force(spark, texts, settings):
    items = [("a", "York of BO"), ("b", None), ("c", ""), ("d", "漢字 zed, zed dü"), ("e", "absent"), ("a", "York of BO"), ("f", "the of ana bo ci e7")]
    found = ranked_search.best_documents(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"), settings)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == ranking(list(enumerate(texts)), set(items), settings.top)


def test_ranked_search_of_nothing(spark, texts):
    docs, items = documents(spark, texts), spark.createDataFrame([(1, "bo")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_best_fit_takes_the_tightest_shard():
    r = random.Random(2)
    sizes = Counter(r.randint(1, 400) for _ in range(500))
    rooms, want = [], []
    for size in sorted(sizes.elements(), reverse=True):
        fits = [(room, k) for k, room in enumerate(rooms) if room >= size]
        k = min(fits)[1] if fits else len(rooms)
        if not fits:
            rooms.append(1000)
        rooms[k] -= size
        want.append((size, k))
    got = [(size, shard) for size, shard, n in sharding.best_fit(sizes.items(), 1000) for _ in range(n)]
    assert got == want
    assert [shard for _, shard, _ in sharding.best_fit([(5000, 2), (10, 1)], 1000)] == [0, 1, 2]


def test_shards_are_even_and_keep_equal_texts_together(spark, tmp_path, texts):
    r = random.Random(5)
    many = [*texts, *["".join(r.choices("abc ", k=r.randint(1, 900))) for _ in range(600)]]
    documents(spark, many).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharding.sharded_documents(spark, str(tmp_path), 4).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(many)))
    home, filled, slots = {}, Counter(), defaultdict(list)
    for row in rows:
        raw = (many[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        assert home.setdefault(raw, row.shard) == row.shard
        filled[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert sorted(slots) == [0, 1, 2, 3] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(filled.values()) < 1.01 * min(filled.values())


def test_shards_of_fixed_capacity(spark, texts):
    docs = documents(spark, texts).selectExpr("doc_id", "lang", "cast(10 as long) as bytes", "'x' as shard")
    # 80 rows in three groups of about 270 bytes
    rows = sharding.shard_groups(docs, "lang", "bytes", capacity=600).collect()
    assert len(rows) == len(texts) and len({r.shard for r in rows}) == 2 and len({(r.lang, r.shard) for r in rows}) == 3
    assert sharding.shard_groups(docs.limit(0), "lang", "bytes", shards=3).count() == 0
