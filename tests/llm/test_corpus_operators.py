"""Corpus operators on small built tables with odd rows, against brute-force versions and round trips.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import (
    decontamination, line_dedup, near_duplicates, packing, pseudonyms, quality_rules, text_quality, token_counts, toxicity, warc, words,
)

DOCS = "doc_id long, text string, source string, n_chars long, score string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ba", "do", "ri", "lu", "ne", "sta", "Mo", "é"]) for _ in range(r.randint(1, 4))) for _ in range(n))


def documents(spark, texts):
    """Documents with a column whose name clashes with an output."""
    return spark.createDataFrame([(i, t, "a" if i % 2 else None, len(t or ""), "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    words_ = base.split(" ")
    near = " ".join([*words_[:60], "other", *words_[61:]])
    return [None, "", " \n\t", "one", base, base, near, prose(2, 90) + "\n" + prose(3, 30), prose(3, 30), "a b c\n" * 40, prose(4, 30_000)]


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicate_groups_equal_brute_force(spark, texts):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert [got[i].kept for i in range(len(texts))] == [i == g for i, g in enumerate(group)]
    assert near_duplicates.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_rows_of_all_hash_tables_are_never_broadcast(spark):
    classes = spark.range(100).select(F.col("id").alias("node"), F.array([F.col("id") % (k + 2) for k in range(11)]).alias("collections"))
    met = near_duplicates._met(near_duplicates._table_rows(classes, 11))
    assert "BroadcastHashJoin" not in met._jdf.queryExecution().toString()
    assert met.count() > 0


def test_index_of_benchmark_items_is_never_broadcast(spark):
    items = spark.range(50).select(F.col("id").alias("item"), F.lit(9).alias("n"), F.xxhash64("id").alias("fingerprint"))
    windows = items.select(
        F.col("item").alias("doc_id"), F.lit(0).alias("start"), "n", F.array("item").alias("items"),
        F.col("fingerprint").bitwiseXOR(F.lit(0x0707070707070703)).alias("fingerprint"),  # 23 bits away, and two in the last block
    )
    near = decontamination._near_items(windows, items, 23)
    assert "BroadcastHashJoin" not in near._jdf.queryExecution().toString()
    assert sorted((r.doc_id, r.item) for r in near.collect()) == [(i, i) for i in range(50)]


def test_repeated_lines_equal_brute_force(spark, texts):
    docs = documents(spark, texts)
    repeated = line_dedup.repeated_lines(docs)
    seen, want = [], {}
    for i, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n")):
            own = set(re.findall(r"\S+", line.lower()))
            if own:
                matches = {j for j, x in seen if 100 * len(own & x) >= 80 * len(own | x)}
                if matches:
                    want[i, k] = matches
                seen.append((i, own))
    found = {(r.doc_id, r.position): r.earlier for r in repeated.collect()}
    assert set(found) == set(want) and all(found[x] in want[x] for x in want)
    left = {r.doc_id: r for r in line_dedup.remove_lines(docs, repeated).collect()}
    assert set(left) == set(range(len(texts))) - {5, 6, 8}
    assert left[7].text == texts[7] and left[0].text is None


def test_long_lines_need_more_than_one_rare_word_in_common(spark):
    lines = spark.createDataFrame([(1, 200, 0), (2, 200, 0)], "id long, n int, parity long")
    met = lines.alias("x").join(lines.alias("y"), F.col("x.id") > F.col("y.id"))
    assert line_dedup._candidates(met, 80, line_dedup._least_shared(80)).count() == 0
    # of 100 words, 11 others leave a similarity of 89 / 111, and 12 others one of 88 / 112
    line = lambda topic, start: " ".join(f"{topic}{k}" for k in range(start, start + 100))
    docs = documents(spark, [line("a", 0), line("a", 11), line("b", 0), line("b", 12)])
    assert [(r.doc_id, r.earlier) for r in line_dedup.repeated_lines(docs).collect()] == [(1, 0)]


def test_long_lines_with_other_words_are_no_candidates(spark):
    # made-up lines of 200 words each; the first two differ in 20 words
    line = lambda start: " ".join(f"word{k}" for k in range(start, start + 200))
    docs = documents(spark, [line(0), line(10), line(1000), line(2000), line(3000)])
    settings = line_dedup.Settings()
    lines = line_dedup._lines(docs, settings, line_dedup.word_rarity(docs, settings.counters)).withColumnRenamed("doc_id", "id").localCheckpoint()
    met = lines.alias("x").join(lines.alias("y"), F.col("x.id") > F.col("y.id"))
    assert line_dedup._candidates(met, 80).count() > 1
    alike = met.where(line_dedup._alike_in_halves(80))
    assert [tuple(r) for r in line_dedup._candidates(alike, 80).collect()] == [(1, 0)]


def test_short_lines_survive_the_loss_of_a_shared_line(spark):
    footer = prose(5, 12)
    docs = documents(spark, [footer, "red rose\nblue sea\n" + footer, footer + "\n \n"])
    left = {r.doc_id: r for r in line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs)).collect()}
    assert {i: r.text for i, r in left.items()} == {0: footer, 1: "red rose\nblue sea"} and left[1].n_chars == 17


def test_short_and_monotonous_lines_repeat_too(spark):
    docs = documents(spark, ["go\nla la la la la la\nnew line here", "Go\nLa la la la la la\nhere line\nhere new line"])
    repeated = line_dedup.repeated_lines(docs)
    assert {(r.doc_id, r.position) for r in repeated.collect()} == {(1, 0), (1, 1), (1, 3)}
    assert [r.text for r in line_dedup.remove_lines(docs, repeated, 5).orderBy("doc_id").collect()][1] == "Go\nhere line\nhere new line"


def test_every_document_has_a_row_of_repeated_lines(spark, tmp_path):
    documents(spark, ["one line\nmore", "other", "more\nnew", "one line", None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = line_dedup.repeated_document_lines(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(0, [], [], 13), (1, [], [], 5), (2, [0], [0], 3), (3, [0], [0], 0), (4, [], [], 0)]


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    item = prose(7, 40)
    altered = " ".join([*item.split(" ")[:-1], "else"])
    texts = [None, "", prose(8, 50) + " " + item.upper() + ", " + prose(9, 50), prose(8, 9) + "\n" + altered, item[: len(item) // 2], prose(10, 300)]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (1, item)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in found} == {(2, 1, 50), (3, 1, 9)}
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_with_another_end_are_all_found(spark):
    items = [prose(k, 50) for k in range(1000, 1400)]
    texts = [" ".join([*item.split(" ")[:-5], prose(k, 5)]) for k, item in enumerate(items)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(400)}
    narrow = decontamination.find_leaks(documents(spark, texts), benchmark, decontamination.Settings(radius=15))
    assert narrow.count() < 400


def test_pseudonyms_keep_formats_and_links(spark):
    text = "card 4028005252517056, 4028-0052-5251-7056; +1 (845) 555-3372 or 845-555-3372; me.x7@mail.example 27.189.188.194 on 1990-02-28"
    clean = "version 1.2, 1990-02-30, 4028005252517057, 999.1.1.1"
    rows = pseudonyms.pseudonymize(documents(spark, [text, clean, None, "", text]), "key").orderBy("doc_id").collect()
    made = rows[0].text
    assert rows[4].text == made and rows[0].n_replaced == 7 and rows[0].score == "x"
    assert [r.text for r in rows[1:4]] == [clean, None, ""]
    assert re.sub(r"\d", "9", made.split("me.x7")[0])[:30] == re.sub(r"\d", "9", text)[:30]
    a, b = re.findall(r"\d{16}|\d{4}-\d{4}-\d{4}-\d{4}", made)
    assert a == b.replace("-", "") != "4028005252517056"
    assert sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(a)) % 10 == 0
    pairs = spark.range(400).selectExpr("cast(id / 20 as long) as a", "id % 20 as b")
    images = pairs.select(pseudonyms.permute(pairs["a"], pairs["b"], (20, 20), "key", "t").alias("p")).distinct().count()
    assert images == 400


def test_neighbouring_values_are_replaced_each(spark):
    card, grouped = "4028005252517056", "4028 0052 5251 7056"
    texts = [
        "2024-01-15 2024-02-15", "123-45-6789 2024", "845-555-3372 170", f"{card} 123", f"12 {card} {card}", f"{grouped} 123", f"2024 {grouped} 1227 {grouped}",
        f"{grouped} 845 555 3372", f"{grouped} 192.168.1.20", f"{grouped} 2024-01-15",
    ]
    rows = pseudonyms.pseudonymize(documents(spark, [*texts, card]), "key").orderBy("doc_id").collect()
    made = rows[-1].text
    spaced = " ".join(made[k : k + 4] for k in range(0, 16, 4))
    assert [r.n_replaced for r in rows] == [2, 1, 1, 1, 2, 1, 1, 2, 2, 2, 1] and made != card
    assert [r.text for r in rows[3:7]] == [f"{made} 123", f"12 {made} {made}", f"{spaced} 123", f"2024 {spaced} 1227 {spaced}"]
    assert [r.text.startswith(spaced) for r in rows[7:10]] == [True] * 3


def test_any_area_code_and_days_first_are_replaced(spark):
    phones = ["+1 (017) 555-7713", "(117) 055-7713", "000-155-0000"]
    days = [f"{d}/{m:02}/2020" for m in range(1, 13) for d in range(13, 29)]
    rows = pseudonyms.pseudonymize(documents(spark, [*phones, " ".join(days), "31/02/2020 13/13/2020"]), "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in rows[:3]] == [1, 1, 1] and rows[4].n_replaced == 0
    assert [re.sub(r"\d", "9", r.text) for r in rows[:3]] == [re.sub(r"\d", "9", p) for p in phones]
    made = rows[3].text.split(" ")
    assert len(set(made)) == len(days) and len(set(made) & set(days)) < 5
    assert all(datetime.strptime(d, "%d/%m/%Y").day > 12 for d in made)


def test_token_counts_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    r = random.Random(3)
    letters = "aabtheresl''''   \n\t\r\xa0éß漢字12٣9!?-…😀́stmdrveSTL"
    texts = ["".join(r.choice(letters) for _ in range(r.randint(0, 60))) for _ in range(3000)]
    texts += [None, "", "don't 'S 's's we'll", "a" * 5000, " " * 700 + "x", "<|endoftext|>a <|endoftext|>", prose(5, 20_000)]
    library = Tokenizer.from_file(path)
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert token_counts.TokenCounter(path).count(pa.array(texts)).tolist() == want


def test_packing_places_every_id_once(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    rows = packing.piece_places(documents(spark, texts), path).collect()
    assert sum(r.length for r in rows) == sum(map(len, ids))
    taken = Counter()
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        taken.update((r.sequence_id, r.offset + k) for k in range(r.length))
    assert max(taken.values()) == 1 and max(k for _, k in taken) < packing.WINDOW
    lengths = Counter(s for s, _ in taken)
    assert all((s, n - 1) in taken for s, n in lengths.items())
    whole = packing.packed_sequences(spark, documents(spark, texts), path).collect()
    assert Counter(len(r.ids) // 4 for r in whole) == Counter(lengths.values())


def test_archives_round_trip(spark, tmp_path):
    page = "<html>" + "é" * 600
    rows = [(1, "http://a", page), (5, "http://b", page), (3, None, page), (7, "http://c", "short"), (8, "http://d", "short"), (9, "x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"file://{tmp_path}/out").cache()
    found = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 5), 5: ("response", None), 3: ("revisit", 5), 7: ("response", None), 8: ("response", None), 9: ("response", None)}
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
    one = warc.record(1, "http://a", b"x" * 200_000)
    assert [p for _, _, p in warc.read_records(io.BytesIO(one + one))] == [b"x" * 200_000] * 2
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(io.BytesIO(one[:-20])))
    damaged = gzip.compress(gzip.decompress(one).replace(b"xx\r\n\r\n", b"xy\r\n\r\n"))
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(io.BytesIO(damaged)))


def test_rules_find_boilerplate_and_depleted_documents(spark):
    menu = prose(20, 60)
    texts = [menu + "\n" + prose(k, 5) for k in range(30)] + [menu + "\n" + prose(k, 80) for k in range(30, 60)] + [prose(k, 60) for k in range(60, 200)]
    got = {r.doc_id: r for r in quality_rules.filter_documents(documents(spark, [*texts, None, ""])).collect()}
    assert [got[i].kept for i in range(200)] == [False] * 30 + [True] * 170
    assert got[0].removed_words == 60 and not got[0].base_failed
    assert got[200].base_failed and got[201].n_words == 0


def test_boilerplate_counts_alike_on_large_hosts(spark):
    menu = prose(20, 60)
    texts = [menu + "\n" + prose(k, 5) for k in range(12)] + [prose(k, 60) for k in range(60, 260)]
    docs = documents(spark, texts).drop("source").selectExpr("*", "'a' as source")
    got = {r.doc_id: r for r in quality_rules.filter_documents(docs).collect()}
    assert [got[i].kept for i in range(212)] == [False] * 12 + [True] * 200


def test_toxic_stems_are_recognised_in_new_forms():
    insult = ["zorkfool", "zorkhead", "zorkish", "zorkly"]
    plain = [prose(k, 80) for k in range(240)]
    toxic = [f"{t[:200]} {insult[k % 4]} {insult[k % 3]} {t[200:]}" for k, t in enumerate(plain[:120])]
    model = toxicity.train(pa.array(toxic + plain[120:]), np.array([1] * 120 + [0] * 120), toxicity.Settings(passes=8))
    fresh = [prose(k, 60) for k in range(900, 940)]
    clean, unseen = toxicity.score_texts(pa.array(fresh), model), toxicity.score_texts(pa.array([f"{t} zorkness zorked" for t in fresh]), model)
    assert np.mean(unseen > clean) > 0.9
    odd = toxicity.score_texts(pa.array([None, "", " ", "x"]), model)
    assert ((odd >= 0) & (odd <= 1)).all()


def test_held_out_toxic_documents_are_caught():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()}
    known = sorted((r["doc_id"], r["toxic"]) for r in pq.read_table(f"{folder}/labels.parquet").to_pylist() if r["toxic"] is not None and r["doc_id"] in texts)
    column, labels = pa.array([texts[i] for i, _ in known]), np.array([toxic for _, toxic in known])
    apart = np.array([zlib.crc32(str(i).encode()) % 5 == 0 for i, _ in known])
    model = toxicity.train(column.filter(pa.array(~apart)), labels[~apart])
    caught = toxicity.score_texts(column.filter(pa.array(apart)), model) >= 0.5
    assert caught[labels[apart] == 1].mean() >= 0.85 and caught[labels[apart] == 0].mean() <= 0.03


def test_symbol_noise_is_poor_text():
    good = [prose(k, 80) for k in range(200)]
    poor = [" ".join(w + "***" for w in prose(k, 80).split(" ")) for k in range(200, 400)]
    model = text_quality.train(pa.array(good + poor), np.array([1] * 200 + [0] * 200))
    assert text_quality.score_texts(pa.array([prose(k, 50) for k in range(900, 930)]), model).min() > 0.7
    assert text_quality.score_texts(pa.array([prose(k, 50).replace(" ", "*** ") for k in range(900, 930)]), model).max() < 0.5
    assert np.isfinite(text_quality.score_texts(pa.array([None, "", "!"]), model)).all()


def test_slices_cover_all_rows():
    texts = pa.array(["ab c", None, "", "x" * 50, " y "])
    rows = [(part.first + i, bytes(part.data[a:b]).decode()) for part in words.slices(texts, 8) for i, (a, b) in enumerate(zip(part.bounds[:-1], part.bounds[1:]))]
    assert rows == list(enumerate(["ab c", "", "", "x" * 50, " y "]))


def test_stages_keep_the_columns_of_documents(spark):
    pipeline = Path(__file__).parents[2] / "corpus_pipeline.py"
    assert pipeline.exists()
    import corpus_pipeline

    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality", "line dedup", "near duplicates", "decontamination", "packing"]
    docs = documents(spark, [prose(1, 80), prose(1, 80), prose(2, 80), None])
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "source", "n_chars", "score"]
    assert {r.doc_id for r in docs.collect()} == {0, 2, 3}
