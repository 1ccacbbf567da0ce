"""Near duplicates, benchmark leaks, licenses, languages and vectors against plain versions."""

import os
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caseledger.llm import decontaminate, language_id, licenses, near_duplicates, nearest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def classes_by_comparing_all(rows):
    """Class and number of links of each document."""
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label, links = list(range(len(rows))), [0] * len(rows)
    pairs = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    first = {x: min(i for (i, _), y in zip(rows, label) if y == x) for x in label}
    return {i: (first[x], n) for (i, _), x, n in zip(rows, label, links)}


def test_near_duplicates_equal_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # so that groups take several blocks
    pick = random.Random(3)
    base = [f"w{pick.randrange(900)}" for _ in range(120)]
    rows = [(0, None), (1, ""), (2, "?!"), (3, "two words"), (4, "Two  WORDS."), (5, "other words")]
    for i in range(6, 130):  # one large group of edited copies, some far from each other
        text = list(base)
        for _ in range(pick.randrange(7)):
            text[pick.randrange(len(text))] = f"w{pick.randrange(900)}"
        rows.append((i, " ".join(text)))
    rows += [(i, " ".join(f"w{pick.randrange(900)}" for _ in range(60))) for i in range(130, 160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("clash"))
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == classes_by_comparing_all(rows)
    assert sum(r.stays for r in got) == len({r.class_id for r in got})
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_edited_passages_are_found_and_others_are_not():
    pick = random.Random(1)
    text = lambda n: " ".join("".join(pick.choices("aeioustrn", k=pick.randrange(2, 8))) for _ in range(n))
    items = [(i, text(30)) for i in range(40)] + [(40, "short")]
    passages = decontaminate.index_passages(items, 0.08)
    for item, passage in items[:40]:
        edited = list(passage)
        for _ in range(int(len(passage) * 0.07)):
            edited[pick.randrange(len(edited))] = "x"
        found = decontaminate.find_passages(passages, pa.array([text(50), f"{text(9)} {''.join(edited)} {text(9)}", None, passage.upper(), passage[: len(passage) // 2]]))
        assert [set(f) for f in found] == [set(), {item}, set(), {item}, set()]
        assert found[3][item] == 0


@pytest.mark.parametrize("edit", ["shorter", "longer"])
@pytest.mark.parametrize("before, after", [(0, 0), (0, 40), (40, 0), (40, 40)])
def test_passages_that_lost_or_gained_words_are_found_anywhere(edit, before, after):
    pick = random.Random(4)
    text = lambda n: " ".join("".join(pick.choices("aeioustrn", k=5)) for _ in range(n))
    items = [(i, text(35)) for i in range(35)]
    passages = decontaminate.index_passages(items, 0.08)
    for item, passage in items:
        edited = passage.split()
        edited[item : item + (edit == "shorter")] = [] if edit == "shorter" else ["added"]
        whole = " ".join(filter(None, [text(before), *edited, text(after)]))
        neighbours = [text(20), whole, text(20)]
        found = decontaminate.find_passages(passages, pa.array(neighbours))
        assert [list(f) for f in found] == [[], [item], []]
        assert found[1][item] <= 6


def test_leaks_from_several_blocks_of_passages(spark):
    items = [(i, f"passage number {i} " + "is long enough to be told from chance") for i in range(9)]
    bench = spark.createDataFrame([*items, (None, "x"), (10, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, items[4][1], 0), (2, "clean", 0), (3, None, 0)], "doc_id long, text string, leaks int")
    got = {r.doc_id: [x.item_id for x in r.leaks if x.edits == 0] for r in decontaminate.find_leaks(docs, bench, ["doc_id", "leaks"], block_bytes=200).collect()}
    assert got == {1: [4], 2: [], 3: []}


@pytest.mark.parametrize("block_bytes", [60, 8 << 20])
def test_passages_without_an_id_are_searched_too(spark, block_bytes):
    items = [(None, "the first passage that has no number of its own"), (None, "another passage that nobody gave any number"), (3, "a passage that has been given a number")]
    docs = spark.createDataFrame([(1, f"{items[0][1]}. {items[1][1]}"), (2, f"{items[1][1]} {items[2][1]}"), (3, "clean")], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"], block_bytes=block_bytes)
    assert {r.doc_id: [tuple(x) for x in r.leaks] for r in found.collect()} == {1: [(None, 0)], 2: [(3, 0), (None, 0)], 3: []}


def test_certain_phrases_and_suppressed_detections(spark):
    texts = {
        1: "Released under the MIT License. Under-the_mit license!", 2: None, 3: "…", 4: "CC BY NC cc by nc", 5: "under the mitt license",
        6: "Licensed under the GNU General Public License, version 3", 7: "under the terms of the Apache License, Version 2.0", 8: "licensed under CC BY-NC-SA 4.0",
    }
    rows = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), ["doc_id"]).collect()
    got = {r.doc_id: (r.n_words, sorted(p.start for p in r.phrases), [d.label for d in r.detections]) for r in rows}
    assert got[1] == (9, [1, 5], ["mit", "mit"])
    assert got[2] == (0, [], []) and got[3] == (1, [], []) and got[5] == (4, [], [])
    assert got[4] == (6, [0, 3], ["cc-by-nc", "cc-by-nc"])
    assert got[6][1:] == ([], ["gpl-3"]) and got[7][1:] == ([5], ["apache-2"])
    assert got[8][2] == ["cc-by-nc-sa"]


def test_held_out_documents_get_their_language(spark, sf001):
    got = language_id.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, total = got.where("held_out and lang is not null").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right / total > 0.97


def test_languages_are_learned_from_different_texts(spark):
    texts = [f"text {'abcdefgh'[i]} of this language" for i in range(8)]
    docs = spark.createDataFrame([(text, "en") for text in texts for _ in range(50)], "text string, lang string")
    learned = language_id.learn_languages(docs, F.lit(True), texts_per_language=8)
    assert learned.costs.tolist() == language_id.build_model({"en": texts}).costs.tolist()
    assert language_id.phrase_costs(learned, pa.array(texts)).max() * len(texts[0]) < 3 * learned.costs[0]


def test_language_of_odd_texts(spark):
    model = language_id.build_model({"en": ["the cat and the dog"], "de": ["der Hund und die Katze"]})
    docs = spark.createDataFrame([(1, None), (2, "12 !"), (3, "und die Katze " * 900), (4, "the dog")], "doc_id long, text string").withColumn("score", F.lit("x"))
    got = {r.doc_id: r for r in language_id.identify_languages(docs, model, ["doc_id", "score"]).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "de", "en"]
    assert got[1].score == 0 and 0 < got[3].score <= 1
    nobody = language_id.build_model({})
    assert {r.lang_pred for r in language_id.identify_languages(docs, nobody, ["doc_id"]).collect()} == {"und"}


@pytest.mark.parametrize("scale", [1, 10**7])
def test_search_equals_brute_force(spark, scale):
    pick = np.random.default_rng(2)
    rows = pick.integers(-9, 9, (300, 4)) * scale
    rows[50:150] = rows[50]  # many ties
    ids = [*range(298), 100, 100]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, rows)] + [(500, None), (600, [1, None]), (None, [1, 2, 3, 4]), (700, [5])], "vec_id long, vector array<long>")
    got = nearest.nearest_vectors(table, F.col("vec_id") % 100 == 0, k=7, data_block=64, query_block=2).collect()
    expected = []
    for a in [a for a, i in enumerate(ids) if i % 100 == 0]:
        best = sorted((-int(rows[a] @ rows[b]), ids[b]) for b in range(300) if b != a)[:7]
        expected += [(ids[a], rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_texts_without_letters_go_with_and_without_labels(spark):
    import corpus_pipeline

    for label in (None, "en"):
        docs = spark.createDataFrame([(1, "some text", label), (2, "12 !", label), (3, None, label), (4, "", label)], "doc_id long, text string, lang string")
        assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_pipeline_keeps_columns_and_clean_documents(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns
    assert corpus_pipeline.run(spark, odd_dir).select("doc_id").distinct().count() > 800
    leaks = duckdb.sql(f"SELECT count(DISTINCT doc_id) FROM '{odd_dir}/documents.parquet' d JOIN '{odd_dir}/benchmark.parquet' b ON contains(d.text, b.text)").fetchall()[0][0]
    assert stage(spark, docs, odd_dir).count() <= docs.count() - leaks
