"""Licence search, benchmark leaks, severity, neighbours, language model and the whole pipeline."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from partwise.llm import decontaminate, language_model, licenses
from partwise.llm.neighbours import nearest_neighbours
from partwise.llm.toxicity import grade_documents, train_severity

COLUMNS = "doc_id long, text string, source string"


def test_license_places_and_misspelt_notices(spark, corpus):
    rows = corpus + [(900, "MIT-License, mit license; é CC  BY-NC", "a"), (901, "under the MIT Licence", "a"),
                     (902, "summit license cc bye", "a"), (903, "mit license mit license cc by cc by", None)]
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, COLUMNS)).collect()}
    phrases = {tuple(p.split()): label for p, label in licenses.PHRASES.items()}
    for doc, text, _ in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i:i + len(p)]) == p]
        r = got[doc]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert got[901].labels == "mit" and got[901].base_labels == "" and 0.9 < got[901].score < 1
    assert got[902].labels == ""


def test_misspelt_names_without_a_lead_in(spark):
    # Notices made up for the test, with deliberate misspellings.
    texts = {"under the terms of the GNU General Public Licence": "gpl", "GNU General Public Licence version 3": "gpl",
             "Apache Licence 2.0": "apache", "the Apache Licence, Version 2.0": "apache", "Apache Licence": "apache",
             "MIT Licence": "mit", "terms of the MIT Licence": "mit", "GNU Lesser General Public Licence": "lgpl",
             "omit licence": "", "mit Linse": "", "terms of the MPL licence": ""}
    rows = [(i, t, "a") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert {t: got[i].labels for i, t in enumerate(texts)} == texts
    assert {n.word for n in got[6].notices} == {3}


def test_short_names_are_not_taken_for_others(spark):
    texts = {"under the MPL license": "mpl", "released under the SIL license": "ofl", "under the ISC license": "isc",
             "under the MS license": "", "SPDX-License-Identifier: BSD-3-Clause": "bsd", "SPDX-License-Identifier: MPL-2.0": "mpl",
             "SPDX-License-Identifier: MIT": "mit", "released as GNU GPL v3": "gpl", "the zlib licence": "zlib",
             "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
             "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd"}
    got = licenses.find_licenses(spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], COLUMNS)).collect()
    assert dict(zip(texts, (r.labels for r in sorted(got, key=lambda r: r.doc_id)))) == texts


def test_misspelt_notices_are_found_within_their_edit_distance():
    """Notices spoilt at random: found just if some part of the text is near enough."""
    rng = random.Random(8)
    for notice in [n for n in licenses.NOTICES if n[0] != " "] * 4:
        spoilt = list(notice)
        for _ in range(rng.randrange(2 * len(notice) // licenses.LETTERS_PER_ERROR + 1)):
            at = rng.randrange(len(spoilt))
            spoilt[at:at + 1] = rng.choice([[], ["x"], [spoilt[at], "y"]])
        text = f" some words {''.join(spoilt)} and more "
        near = edit_distance(notice, text) <= len(notice) // licenses.LETTERS_PER_ERROR
        assert bool(licenses.fuzzy_places(text.encode(), notice, licenses.notice_pattern(notice))) == near, (notice, text)


def test_each_of_several_notices_is_listed():
    # Misspelt on purpose.
    for notice, text in (("mozilla public license", b" mozilla publik license mozilla public license "),
                         (" mit license ", b" mit licence mit license mit licence ")):
        found = licenses.fuzzy_places(text, notice, licenses.notice_pattern(notice))
        assert [errors for *_, errors in found] == [1, 0, 1][:len(found)] and len(found) == text.count(notice.split()[0].encode())


def edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_edit_distance_of_substrings():
    rng = random.Random(1)
    for _ in range(200):
        p, t = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (12, 30))
        edits, end = decontaminate.nearest(p, t)
        assert edits == edit_distance(p, t)
        assert edits == min(edit_distance(p, t[:end]), len(p))


def test_leaks_are_found_within_the_edits_allowed(spark, corpus):
    item = "Seven small boats left the harbour before dawn and only three came back with any fish at all"
    edited = item.replace("harbour", "harbor").replace("dawn", "dawm")
    far = " ".join(w[::-1] if i % 2 else w for i, w in enumerate(item.split()))
    rows = corpus + [(900, f"x {item.upper()} y", "a"), (901, f"so {edited}, he said", "a"), (902, far, "a"), (903, item[:45], "b")]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "word"), (4, item)], "item_id long, text string")
    got = decontaminate.find_leaks(spark.createDataFrame(rows, COLUMNS), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [
        (next(doc for doc, text, _ in corpus if text == "word"), 3, 0), (900, 1, 0), (900, 4, 0), (901, 1, 2), (901, 4, 2)]


def test_short_items_and_scripts_without_blanks(spark):
    passage = "七艘小船在黎明前离开港口只有三艘带着鱼回来"
    items = [(1, passage), (2, "港口"), (3, "เรือเล็ก"), (4, "Blue whale"), (5, " "), (6, "four small words here")]
    rows = [(1, f"他说{passage}。", "a"), (2, "เห็นเรือเล็กเจ็ดลำ", "a"), (3, "the blue  WHALE, again", "a"), (4, "blue whales", "a"),
            (5, "with four smal words here", "a"), (6, f"他说{passage.replace('黎', '天')}", "a"), (7, None, "a")]
    got = decontaminate.find_leaks(spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got.collect()) == [
        (1, 1, 0), (1, 2, 0), (2, 3, 0), (3, 4, 0), (5, 6, 1), (6, 1, 1), (6, 2, 0)]


def test_severity_on_held_out_documents(spark, corpus):
    # The marked words are made up for the test.
    rng, marked = random.Random(4), ["zorgle", "blimfy", "quandish"]
    rows, labels = [], []
    for i in range(600):
        words = (corpus[i % 60][1] or "").split()
        toxic = i % 4 == 0
        for _ in range(toxic * rng.randint(1, 8)):
            words.insert(rng.randint(0, len(words)), rng.choice(marked))
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None, None), (700, "", "a")], COLUMNS)
    known = spark.createDataFrame([*labels[:400], (5, None), (None, 1)], "doc_id long, toxic int")
    got = {r.document.doc_id: r for r in grade_documents(docs, train_severity(docs, known)).collect()}
    assert np.mean([(got[i].toxic_chance >= 0.5) == toxic for i, toxic in labels[400:]]) > 0.97
    assert all(0 <= r.severity <= 3 for r in got.values()) and len(got) == 602
    mild, strong = (np.mean([got[i].severity for i, t in labels if t and low <= sum(w in marked for w in rows[i][1].split())
                             / len(rows[i][1].split()) < high]) for low, high in ((0, 0.05), (0.2, 1)))
    assert mild < strong
    nothing = train_severity(docs, known.where("toxic = 0"))
    assert grade_documents(docs, nothing).where("severity > 0").count() == 0


def test_neighbours_recall_and_exact_scores(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1500, 32)).astype(np.float32)
    vectors[200:230] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 32), (5200, [math.nan] * 32), (5300, [None] * 32), (5400, [1.0]), (None, [1.0] * 32), rows[7]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(4)
    got = nearest_neighbours(df, F.col("vec_id") % 100 == 0).collect()
    found = 0
    for q in range(0, 1500, 100):
        far = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        far[q] = np.inf
        mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, *_ in mine] == list(range(1, 11))
        assert all(math.isclose(s, far[v], rel_tol=1e-12) for _, v, s in mine)
        found += len({v for _, v, _ in mine} & set(np.lexsort((np.arange(1500), far))[:10]))
    assert len(got) == 150 and found / 150 >= 0.9
    assert [r.vec_id for r in sorted((r for r in got if r.query_id == 0), key=lambda r: r["rank"])] == list(range(200, 210))
    few = nearest_neighbours(df.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert len(few) == 3 and nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_neighbours_of_a_table_with_many_repeated_rows(spark):
    rows = [(i, [1.0, float(i)]) for i in range(30) for _ in range(25)] + [(3, [1.0, 0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    got = sorted(nearest_neighbours(df, F.col("vec_id") == 0).collect(), key=lambda r: r["rank"])
    assert [(r.vec_id, r.score) for r in got] == [(3, 0.5), (1, 1.0), (2, 2.0)] + [(i, float(i)) for i in range(4, 11)]


@pytest.mark.parametrize("guests", [6, 50, 400])
def test_tables_of_a_dish_follow_the_restaurant_process(guests):
    discount, weight, chance = 0.7, 0.1 * guests, np.array([0.0, 1.0])
    for n in range(1, guests):
        chance = np.r_[chance * np.maximum(n - discount * np.arange(len(chance)), 0), 0] + weight * np.r_[0, chance]
        chance /= chance.sum()
    mean = (chance * np.arange(len(chance))).sum()
    spread = ((chance * np.arange(len(chance)) ** 2).sum() - mean ** 2) ** 0.5
    got = language_model.draw_tables(np.full(20000, guests), np.full(20000, weight), discount, np.random.default_rng(1))
    assert abs(got.mean() - mean) < 0.03 * mean and abs(got.std() - spread) < 0.05 * spread


def test_tables_grow_with_the_guests():
    # A frequent dish beside many rare ones sends its share of the tables to the parent.
    count, base = np.r_[100_000, np.ones(10_000, np.int64)], np.r_[0.01, np.full(10_000, 0.99 / 10_000)]
    place = language_model.Restaurant(count, None, 0.7)
    place.reseat(base, np.random.default_rng(2))
    assert 60 < place.tables[0] < 150 and (place.tables[1:] == 1).all()


@pytest.mark.parametrize("bucket", [4_000_000, 900])
def test_language_model_counts_and_held_out_likelihood(spark, corpus, monkeypatch, bucket):
    # Small buckets split the restaurants of frequent words.
    monkeypatch.setattr(language_model, "KNOWN", 150)
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", bucket)
    rng = random.Random(8)
    chain = {w: rng.sample(range(40), 3) for w in range(40)}
    rows = list(corpus)
    for i in range(300):
        word, text = rng.randrange(40), []
        for _ in range(60):
            text.append(f"w{word}")
            word = rng.choice(chain[word])
        rows.append((1000 + i, " ".join(text), "c"))
    docs = spark.createDataFrame(rows, COLUMNS)
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.train(docs.where(~held))
    got = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    count = Counter()
    for doc, text, _ in rows:
        if zlib.crc32(str(doc).encode()) % 7 != 2:
            count.update(language_model.tokens(text))
    total, distinct = sum(count.values()), len(count)
    for doc, text, _ in rows:
        words = language_model.tokens(text)
        want = sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in words)
        assert (got[doc].n_tokens, got[doc].n_known) == (len(words), sum(w in count for w in words))
        assert got[doc].train_tokens == total and math.isclose(got[doc].base_score, want, rel_tol=1e-9)
    unheard = [got[d] for d, *_ in rows if d >= 1000 and zlib.crc32(str(d).encode()) % 7 == 2]
    assert sum(r.score for r in unheard) > 0.95 * sum(r.base_score for r in unheard)
    # A text of the chain has three likely words at each place, which counts alone can't tell.
    chained = [got[d] for d in range(1000, 1300) if zlib.crc32(str(d).encode()) % 7 == 2]
    assert sum(r.score for r in chained) > 0.6 * sum(r.base_score for r in chained)
    assert all(math.isclose(r.perplexity, 10 ** (-r.score / r.n_tokens)) for r in got.values())
    # Chances after any context, and of the words that share a dish, add up to one.
    vocabulary, dishes = model.vocabulary, np.arange(151, dtype=np.uint64)
    blocks = model.pairs.collect()
    every = [language_model.unpacked_sorted(r.pairs, r["size"]) for r in blocks]
    counts = [language_model.unpacked(r.counts, r["size"], np.int64) for r in blocks]
    order = np.argsort(np.concatenate(every))
    place = language_model.Seating(vocabulary, np.concatenate(every)[order], np.concatenate(counts)[order], model.parents[0], model.discount, 1)
    for context in [*range(0, 150, 10), 1 << 20]:
        sums = place.chances(np.uint64(context << language_model.DISH_BITS) | dishes).sum()
        assert math.isclose(sums, 1, abs_tol=1e-6)
    rare = sum(p * (sum(c == n for c in count.values()) - sum(vocabulary.counts == n)) for n, p in zip(model.rare_counts, model.rare_chances))
    assert math.isclose(rare + model.unseen, 1, abs_tol=0.01)
    assert language_model.score_texts(docs.limit(0), language_model.train(docs.limit(0))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_keeps_columns_and_each_decision(spark, folder):
    root = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mix = corpus_pipeline.run(spark, root)
    assert mix.columns == [*docs.columns, "mix_finish"]
    texts = [r.text for r in mix.select("doc_id", "text").distinct().collect()]
    assert 0 < len(texts) < docs.count()
    items = [decontaminate.plain(r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    assert not any(i and i in decontaminate.plain(t) for t in texts for i in items if len(i.split()) >= 5)


def test_stages_accept_an_empty_table(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0


def test_documents_that_share_an_id_but_not_their_text_are_judged_apart(spark, corpus):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    item = max((r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()), key=len)
    texts = [t for _, t, _ in corpus[:60] if len(t) > 300][:4]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (7, texts[0]), (None, texts[0])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), root)
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [rows[0], rows[1], rows[3], rows[4]]))
    leaking = spark.createDataFrame([(1, texts[0]), (1, f"{texts[1]} {item} end")], "doc_id long, text string")
    assert [r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, leaking, root).collect()] == [texts[0]]
