"""Registered jobs and models against the same rules written plainly."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.language import ORDER, code_lengths, context_trees
from ledgerline.llm.quality import draw_key, least_key
from ledgerline.llm.sharding import shard_documents
from ledgerline.llm.url_rules import RULES, judge_pages


def plain_code_length(training: bytes, text: bytes) -> float:
    """Bits of a text by prediction by partial matching, byte by byte."""
    seen: defaultdict = defaultdict(Counter)
    for i, byte in enumerate(training):
        for k in range(ORDER + 1):
            if byte:
                seen[(b"\0" * ORDER + training[:i])[-k:] if k else b""][byte] += 1
    bits = 0.0
    for i, byte in enumerate(text):
        for k in range(ORDER, -1, -1):
            context = seen.get((b"\0" * ORDER + text[:i])[-k:] if k else b"")
            if context is None:
                continue
            total, kinds = sum(context.values()), len(context)
            if byte in context:
                bits += math.log2((total + kinds) / context[byte])
                break
            bits += math.log2((total + kinds) / kinds)
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("seed", range(4))
def test_whole_texts_cost_what_a_plain_coder_needs(seed):
    draw = random.Random(seed)
    words = {lang: ["".join(draw.choices(letters, k=draw.randrange(1, 7))) for _ in range(25)] for lang, letters in (("a", "abcde"), ("b", "cdefgé"))}
    texts = {lang: b"".join(b"\0" * ORDER + " ".join(draw.choices(own, k=60)).encode() for _ in range(5)) for lang, own in words.items()}
    trees = context_trees(texts)
    for own in (*words.values(), ["zzz", "a", "é"]):
        text = " ".join(draw.choices(own, k=50)).encode()
        bits = code_lengths(trees, np.frombuffer(b"\0" * ORDER + text, np.uint8))[ORDER:].sum(axis=0)
        assert bits.tolist() == pytest.approx([plain_code_length(texts[lang], text) for lang in trees.languages], rel=1e-4)


def test_shards_of_stored_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    sizes = [len((d.text or "").encode()) + 8 for d in docs]
    expected, before, slots = {}, 0, Counter()
    for d, size in zip(docs, sizes, strict=True):
        shard = min(23, int((2 * before + size) / (2 * sum(sizes)) * 24))
        expected[d.doc_id] = (size, crc32((d.text or "").encode()), "bytes", shard, slots[shard], None)
        slots[shard] += 1
        before += size
    assert {r.doc_id: tuple(r)[1:] for r in shard_documents(spark, small_dir).collect()} == expected


def test_rules_on_stored_pages(spark, small_dir):
    def judged(url: str | None) -> tuple:
        head, mark, rest = (url or "").partition("://")
        if not mark:
            return "", "", None, "allow"
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
        fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        return host, path, rule, RULES.get(rule, "allow")

    pages = {r.page_id: r.url for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    assert {r.page_id: tuple(r)[1:] for r in judge_pages(spark, small_dir).collect()} == {i: judged(u) for i, u in pages.items()}


def test_draw_takes_as_many_as_weigh_and_favours_heavy_rows(spark):
    """Two kinds of rows: worth a half and a tenth."""
    weight = F.when(F.col("id") % 2 == 0, F.log(F.lit(0.5))).otherwise(F.log(F.lit(0.1)))
    rows = spark.range(20_000).select("id", weight.alias("log_weight")).withColumn("key", draw_key("id"))
    kept = rows.where(F.col("key") >= least_key(rows)).groupBy(F.col("id") % 2).count().collect()
    heavy, light = (dict(map(tuple, kept))[i] for i in (0, 1))
    assert heavy + light == 6000
    # A draw without replacement: after a time t, a row of weight w is out with a chance of 1 - exp(-w t).
    t = next(t / 1000 for t in range(10_000) if 2 - math.exp(-0.5 * t / 1000) - math.exp(-0.1 * t / 1000) >= 0.6)
    assert heavy == pytest.approx(10_000 * (1 - math.exp(-0.5 * t)), rel=0.05)
