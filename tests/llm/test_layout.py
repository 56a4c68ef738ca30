"""Mixing, packing, sharding, URL rules, components and the whole pipeline on made-up rows."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.common import text_blocks
from ledgerline.llm.components import connected_components
from ledgerline.llm.mixing import mix_plan, mixed_corpus, quality_weight, source_targets, with_copies, with_draw
from ledgerline.llm.packing import TOKENIZER_FILE, WordIds, pack_corpus, pack_lengths
from ledgerline.llm.sharding import balanced_shards
from ledgerline.llm.url_rules import judge_urls


def test_targets_share_what_small_sources_leave():
    targets = source_targets({"a": 10, "b": 1000, None: 1000, "c": 0})
    assert targets["a"] == 30 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(2010)
    # b weighs 2; the source without a name comes last and weighs 1 again.
    assert targets["b"] == pytest.approx(2 * targets[None])


def test_mix_reaches_targets_and_repeats(docs, no_docs):
    drawn = with_draw(docs.drop("size"))
    taken = with_copies(drawn, mix_plan(drawn)).select("source", "_size", "target", "source_size", "copies").collect()
    by = defaultdict(int)
    for r in taken:
        by[r.source, r.target] += r._size * r.copies
        assert 0 <= r.copies <= 3
    for (source, target), got in by.items():
        rows = [r._size for r in taken if r.source == source]
        assert abs(got - target) <= max(rows) / 2, source
    assert sorted(map(str, mixed_corpus(docs).collect())) == sorted(map(str, mixed_corpus(docs).collect()))
    assert mixed_corpus(docs).columns == docs.columns
    assert mixed_corpus(no_docs).count() == 0


def test_rows_that_repeat_are_taken_one_by_one(spark):
    """Six tenths of one source's rows are the same; it is to give a third of what it has."""
    rows = [("a", 1, "w " * 100)] * 60 + [("a", i, "w " * 100) for i in range(2, 42)] + [("b", 99, "w " * 5000)] + [("c", 98, "w " * 5000)]
    drawn = with_draw(spark.createDataFrame(rows, "source string, doc_id long, text string"))
    for weights in ((1, 2, 3), (1, 1, 1), (3, 1, 2)):
        by = defaultdict(list)
        for r in with_copies(drawn, mix_plan(drawn, weights)).collect():
            by[r.source, r.target].append(r._size * r.copies)
        for (source, target), taken in by.items():
            assert len(taken) == (100 if source == "a" else 1)
            assert abs(sum(taken) - target) <= (50 if source == "a" else 2500)


def test_patterns_hold_every_length_once():
    counts = {1: 50, 7: 3, 60: 11, 99: 4, 100: 2}
    held = defaultdict(int)
    for n, pattern in pack_lengths(counts, 100):
        assert sum(pattern) <= 100
        for length in pattern:
            held[length] += n
    assert held == counts


def test_packing_round_trip(docs, corpus, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    special = [(200, "<|endoftext|>The END, it's x<|startoftext|>   café Café, İ"), (201, "A,B. C..")]
    extra = docs.sparkSession.createDataFrame(special, "doc_id long, text string")
    rows = pack_corpus(docs.select("doc_id", "text").union(extra), length=64).collect()
    expected = []
    for doc_id, text in [r[:2] for r in corpus] + special:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(doc_id, at, min(64, len(ids) - at), zlib.crc32(ids[at: at + 64].tobytes()), len(ids)) for at in range(0, len(ids), 64)]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_corpus(no_docs).count() == 0


def test_a_tokenizer_that_keeps_case_and_blanks(spark, tmp_path):
    """Its ids are those of whole texts."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = {c: i for i, c in enumerate(pre_tokenizers.ByteLevel.alphabet())}
    tokenizer = Tokenizer(models.BPE(letters, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(f"{tmp_path}/bytes.json")
    text = "One  TWO, three.\n"
    ids = np.array([*tokenizer.encode(text).ids, 1], "<u4")
    row = pack_corpus(spark.createDataFrame([(1, text)], "doc_id long, text string"), f"{tmp_path}/bytes.json").first()
    assert (row.doc_tokens, row.ids_crc32) == (len(text) + 1, zlib.crc32(ids.tobytes()))


def test_shards_are_even_and_gapless(docs, no_docs):
    rows = docs.select("doc_id", "shard", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("bytes") + 8)
    rows = rows.toDF("doc_id", "shard", "bytes")
    placed = balanced_shards(rows, ["doc_id", "bytes"], "bytes", 3).collect()
    assert len(placed) == docs.count()
    largest = max(r.bytes for r in placed)
    for shard in range(3):
        own = [r for r in placed if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.bytes for r in own) - sum(r.bytes for r in placed) / 3) <= largest
    assert balanced_shards(rows.where("doc_id < 0"), ["doc_id"], "bytes", 3).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 90)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 90)}


def test_pages_without_a_host_share_nothing(spark):
    pages = [("mailing list", "<link rel=canonical href='http://w.net/p'>"), ("about us", ""), (None, ""), ("http://", ""), ("http://w.net/p", "")]
    frame = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id long, url string, html string")
    assert [r.verdict for r in judge_urls(frame).orderBy("page_id").collect()] == ["allow"] * 4 + ["block"]


URLS = [
    ("https://A.Example.NET/en/1?x#y", None, "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://badexample.com/de/", None, "badexample.com", "/de/", None, "allow"),
    ("http://example.com/de/", None, "example.com", "/de/", "example.com/de/", "block"),
    ("http://x.net", None, "x.net", "", None, "allow"),
    (None, None, "", "", None, "allow"), ("no scheme", "<p>", "", "", None, "allow"),
    # An alias of a blocked page, one of that alias, and one that also leads to an allowed page.
    ("http://one.example/a", '<link rel="canonical" href="http://w.net/p">', "one.example", "/a", None, "block"),
    ("http://two.example/b", '<meta http-equiv="refresh" content="0; url=http://one.example/a/">', "two.example", "/b", None, "block"),
    ("http://three.example/c", "<link href='http://v.net/q' rel='canonical'><meta property='og:url' content='http://u.org/fr/z'>", "three.example", "/c", None, "allow"),
]


def test_aliases_keep_the_query_and_may_be_relative(spark):
    pages = [
        ("http://shop.example/view.php?id=1", '<meta http-equiv=refresh content="0; url=http://v.net/q">', "block"),
        ("http://shop.example/view.php?id=2", "", "allow"),
        ("http://shop.example/view.php?utm_source=x&id=1", "", "block"),
        ("http://example.com/fr/a/old.html", "<link rel=canonical href='../../de/new.html?a=1&amp;b=2'>", "block"),
        ("http://six.example/a/start", "<meta http-equiv='refresh' content='0; url=next.html'>", "block"),
        ("http://six.example/a/next", "<link rel='canonical' href='//v.net/z'>", "block"),
        ("http://six.example/a/other", "<meta name=description content='refresh next.html'>", "allow"),
    ]
    frame = spark.createDataFrame([(i, u, h) for i, (u, h, _) in enumerate(pages)], "page_id long, url string, html string")
    assert [r.verdict for r in judge_urls(frame).orderBy("page_id").collect()] == [v for _, _, v in pages]


def test_urls_and_their_aliases(spark):
    pages = spark.createDataFrame([(i, u[0], u[1], "clash") for i, u in enumerate(URLS)], "page_id long, url string, html string, host string")
    got = [tuple(r)[1:] for r in judge_urls(pages).orderBy("page_id").collect()]
    assert got == [u[2:] for u in URLS]
    assert judge_urls(pages.where("page_id < 0")).count() == 0


def test_pipeline_runs_on_stored_tables(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert packed.count() > 0


def test_draw_favours_what_looks_like_good_documents(spark, no_docs):
    # Made-up prose and junk; every second document is labelled.
    texts = [f"The boat number {i} went slowly down the river to the sea." if i % 4 < 2 else f"BUY 50% {i} $$$ NOW!!! >> {i * 7}" for i in range(400)]
    docs = spark.createDataFrame([(i, "s", t) for i, t in enumerate([*texts, None, ""])], "doc_id long, source string, text string")
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(0, 400, 2)] + [(None, 1), (7, None)], "doc_id long, quality int")
    weight = {r.doc_id: r.w for r in docs.select("doc_id", quality_weight(docs, labels).alias("w")).collect()}
    assert min(weight[i] for i in range(1, 400, 4)) > 0.9 and max(weight[i] for i in range(3, 400, 4)) < 0.1
    assert all(0.01 <= w <= 1 for w in weight.values())
    # Half of the words are wanted: nearly all of them come from prose.
    drawn = with_draw(docs, quality_weight(docs, labels))
    first = [r.doc_id for r in drawn.orderBy("_key").limit(150).collect()]
    assert sum(i % 4 < 2 for i in first) > 140
    same = docs.select(quality_weight(docs, labels.where("quality > 1")).alias("w")).distinct().collect()
    assert [r.w for r in same] == [0.5]
    assert mixed_corpus(no_docs, labels).count() == 0


def test_packing_with_little_room_for_words_keeps_to_it(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        words = WordIds(f.read(), room=2000)
    texts = [r.text or "" for r in docs.select("text").collect()]
    assert [words.text_ids(t) for t in texts] == [words.whole(t) for t in texts]
    assert 0 < sum(len(w) + len(ids) + 200 for w, ids in words.items()) <= 2000
    assert set(pack_corpus(docs, word_room=2000).collect()) == set(pack_corpus(docs).collect())


def test_runs_of_text_stay_short():
    texts = pa.array(["word " * 2000] * 200)
    runs = list(text_blocks(texts))
    assert sum(n for _, n, _, _ in runs) == 200
    assert max(len(raw) for _, _, raw, _ in runs) <= 1 << 18
