"""Main text, language, quality and near-duplicate documents on made-up rows."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import near_documents
from ledgerline.llm.language import context_trees, code_lengths, known_language_documents, learn_languages, predict_languages
from ledgerline.llm.main_text import extract_main_text
from ledgerline.llm.near_documents import distinct_documents, near_duplicate_groups
from ledgerline.llm.quality import good_documents, importance_model, log_weights
from tests.llm.conftest import WORDS

PAGES = [
    ("<nav><a href=/>Home</a></nav><article><h1>Boats</h1><p>A  <b>quiet</b>\nday &amp; night.<p>Later</article><footer>Legal</footer>", "Boats\nA quiet day & night.\nLater"),
    ("<div class='sidebar'><p>Links here</p></div><div id=content><p>First text of the page.</p><script>'</p>'</script><p>x &lt; y</p></div>", "First text of the page.\nx < y"),
    ("<main><article><p>The story itself.</p></article></main><section class=comments><article class=comment><p>Nice story!</p></article></section>", "The story itself."),
    ("<article><p>Open <!-- > hidden --> end", "Open end"),
    ("<svg class='a' /><math/><article><p>After the icon.</p><svg width=5/>drawn</svg></article>", "After the icon."),
    (None, ""), ("", ""), ("<nav><a href=/>Home</a></nav>", ""),
]


def test_main_text_of_articles_only(spark):
    pages = spark.createDataFrame([(i, h, "clash") for i, (h, _) in enumerate(PAGES)], "id long, html string, text string")
    got = {r.id: r.text for r in extract_main_text(pages).collect()}
    assert got == {i: t for i, (_, t) in enumerate(PAGES)}


def test_main_text_reads_deep_and_long_pages(spark):
    html = "<div>" * 3000 + "<article><p>" + "word " * 50_000 + "</p></article>"
    pages = spark.createDataFrame([(1, html)], "id long, html string")
    assert extract_main_text(pages).first().text.count("word") == 50_000


def test_code_lengths_follow_the_escape_rule():
    import numpy as np

    trees = context_trees({"a": b"\0abab", "b": b"\0bb"}, order=1)
    bits = code_lengths(trees, np.frombuffer(b"\0ab", np.uint8))
    # Language a: after "a" only "b" was seen, twice, so it has 2 of 2 + 1 shares.
    assert bits[2, 0] == pytest.approx(np.log2(3 / 2))
    # Language b never saw "a": no escape from that context, then "b" has 2 of 2 + 1 shares below it.
    assert bits[2, 1] == pytest.approx(np.log2(3 / 2))


def test_languages_of_held_out_texts(docs):
    named = docs.withColumnRenamed("doc_id", "n").drop("id").withColumnRenamed("n", "id")
    trees = learn_languages(named.where("id % 2 = 0"))
    found = predict_languages(named.where("id < 150"), trees).join(named.select("id", "lang").distinct(), "id")
    assert found.where("lang <> lang_pred").count() == 0
    odd = {r.id: (r.lang_pred, r.score) for r in predict_languages(named.where("id IN (150, 151, 152, 155)"), trees).collect()}
    assert odd == dict.fromkeys((150, 151, 152, 155), ("und", 0.0))


def test_language_score_does_not_depend_on_the_texts_around(spark, docs):
    named = docs.where("doc_id < 60").select(F.col("doc_id").alias("id"), "text", "lang")
    trees = learn_languages(named)
    mixed = [(i, "the boats avec des gens " + "x" * i) for i in range(40)]
    scores = [
        {r.id: r.score for r in predict_languages(spark.createDataFrame(rows, "id long, text string").coalesce(1), trees).collect()}
        for rows in (mixed, mixed[::-1])
    ]
    assert scores[0] == scores[1]


def test_every_labelled_language_is_learned(docs):
    """Also when each text is longer than all that is wanted of a language."""
    named = docs.where("doc_id < 6").select(F.col("doc_id").alias("id"), "text", "lang").where("lang IS NOT NULL")
    assert learn_languages(named, chars=1).languages == ["de", "en", "fr"]


def test_language_stage_drops_texts_in_no_learned_language(spark, docs):
    """A language without labels, and random letters made up for the test."""
    draw = random.Random(3)
    finnish = "talossa oli kylmä vesi ja ihmiset kävelivät hitaasti joen yli kun monta venettä kulki ohi hiljaa yöllä".split()
    letters = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(100)]
    rows = [(1000 + i, " ".join(draw.choices(words, k=200)), None, "s0", None, None, None) for i, words in enumerate((finnish, letters))]
    kept = known_language_documents(docs.union(spark.createDataFrame(rows, docs.schema)))
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(150)) <= ids and not ids & {1000, 1001}


def test_texts_with_letters_always_get_a_language(spark, docs):
    """Random letters, made up for the test, fit no language but are closest to one."""
    draw = random.Random(3)
    trees = learn_languages(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    texts = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(100)), "12 34", WORDS["de"][0]]
    found = predict_languages(spark.createDataFrame([*enumerate(texts)], "id long, text string"), trees).orderBy("id").collect()
    assert [(r.lang_pred != "und", r.score > 0, r.fits) for r in found] == [(True, True, False), (False, False, False), (True, True, True)]


def test_language_stage_takes_any_column_name(docs):
    named = docs.where("doc_id < 60").withColumnsRenamed({"size": "meta.url", "id": "crawl-date", "shard": "word count"})
    assert known_language_documents(named).columns == named.columns


def test_language_stage_keeps_columns_and_rows_without_labels(docs, no_docs):
    kept = known_language_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= set(range(150))
    assert known_language_documents(docs.withColumn("lang", F.lit(None).cast("string"))).count() == docs.count()
    assert known_language_documents(no_docs).count() == 0


def test_quality_tells_prose_from_litter(spark, docs, no_docs):
    litter = docs.where("doc_id < 30").withColumns({"doc_id": F.col("doc_id") + 1000, "text": F.regexp_replace("text", " ", "%% | ")})
    both = docs.union(litter)
    labels = spark.createDataFrame([(i, 1) for i in range(60)] + [(None, 1), (1001, 0)], "doc_id long, quality int")
    kept = good_documents(both, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert set(range(150)) <= set(ids) and not [i for i in ids if i and i >= 1000]
    assert good_documents(no_docs, labels).count() == 0
    assert good_documents(docs, labels.where("quality = 9")).count() == docs.count()


def test_quality_tells_prose_from_junk_in_ordinary_words(spark, docs):
    """Keyword lists and random letters, made up for the test, with the sentences and cases of prose."""
    draw = random.Random(8)
    adverts = "cheap watches online best price discount shipping casino bonus loans".split()
    letters = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randrange(2, 9))) for _ in range(400)] for _ in range(40)]
    junk = [[draw.choice(adverts) for _ in range(80)] for _ in range(40)] + letters
    rows = [(1000 + i, " ".join(words), None, "s0", None, None, None) for i, words in enumerate(junk)]
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    ids = {r.doc_id for r in good_documents(docs.union(spark.createDataFrame(rows, docs.schema)), labels).collect()}
    assert set(range(150)) <= ids and not [i for i in ids if i and i >= 1000]


def test_weight_is_the_sum_over_the_whole_text(spark):
    texts = spark.createDataFrame([(1, "a b. C d!"), (2, None), (3, "")], "id long, text string")
    model = importance_model(texts, texts.where("id = 1").select("id"))
    got = {r.id: r.log_weight for r in log_weights(texts, model).collect()}
    assert got[2] == got[3] == -1000.0 and got[1] > -10


def brute_groups(rows: list[tuple], words: int) -> dict:
    sets = {}
    for doc_id, text in rows:
        w = (text or "").encode().lower().split()
        sets[doc_id] = frozenset(zip(*(w[k:] for k in range(words)))) if len(w) >= words else frozenset([tuple(w)] if w else [])
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(docs, corpus, words):
    named = docs.select(F.col("doc_id").alias("id"), "text")
    rows = near_duplicate_groups(named, words).collect()
    expected = brute_groups([r[:2] for r in corpus if r[0] is not None], words)
    assert len(rows) == len(corpus)
    assert {r.id: (r.n_shingles, r.component_id) for r in rows if r.id is not None} == expected
    assert [r.component_id for r in rows if r.id is None] == [expected[1][1]]


@pytest.mark.parametrize("text", ["one two", "one two three"])
def test_a_partition_may_hold_one_short_text(spark, text):
    rows = near_duplicate_groups(spark.createDataFrame([(1, text)], "id long, text string").coalesce(1), 5).collect()
    assert [(r.id, r.n_shingles, r.component_id) for r in rows] == [(1, 1, 1)]


@pytest.mark.parametrize("rows, stack", [(512, 32), (4, 1), (3, 2)])
def test_crowded_band_keeps_every_link(spark, monkeypatch, rows, stack):
    """A chain in which each text resembles only its neighbours stays one group, into however many pieces its bands are cut."""
    monkeypatch.setattr(near_documents, "CHUNK_ROWS", rows)
    monkeypatch.setattr(near_documents, "STACK", stack)
    words = [f"w{i}" for i in range(260)]
    chain = [(i, " ".join(words[4 * i: 4 * i + 60])) for i in range(50)]
    rows = near_duplicate_groups(spark.createDataFrame(chain, "id long, text string"), 2).collect()
    assert {r.component_id for r in rows} == {0}


def test_one_document_of_each_group_stays(docs, corpus, no_docs):
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    expected = brute_groups([r[:2] for r in corpus if r[0] is not None], 5)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, g in expected.values()})
    assert distinct_documents(no_docs).count() == 0


def test_different_texts_with_one_id_both_stay(spark, docs):
    more = docs.where("doc_id = 7").withColumn("text", F.lit("another text of some more words than five"))
    kept = distinct_documents(docs.where("doc_id < 30").union(more).union(more))
    assert kept.where("doc_id = 7").select("text").distinct().count() == kept.where("doc_id = 7").count() == 2
    assert kept.count() == distinct_documents(docs.where("doc_id < 30")).count() + 1
