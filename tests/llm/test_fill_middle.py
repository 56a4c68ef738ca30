"""Gap-filling texts: exact cuts, exact round trips."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.fill_middle import MiddleForm, SkipList, cut_documents, fill_in_middle, restored_text, unit_widths


@pytest.mark.parametrize("count", [0, 1, 15, 16, 17, 300, 5000])
def test_skip_list_finds_every_rank(count):
    widths = np.random.default_rng(count).integers(0, 9, count)
    units = SkipList(widths)
    ends = np.concatenate([[0], np.cumsum(widths)])
    for rank in {0, 1, count // 3, max(0, count - 1), count}:
        if rank <= count:
            assert units.code_points_before(rank) == ends[rank]


def test_units_cover_the_whole_text():
    text = "  Œil de  bœuf,\n\tété 🙂 x"
    widths = unit_widths(text, re.compile(r"\S+"))
    assert widths.tolist() == [6, 4, 7, 4, 2, 1]
    assert sum(widths) == len(text) and unit_widths("", re.compile(r"\S+")).tolist() == []
    assert unit_widths("   ", re.compile(r"\S+")).tolist() == [3]


def expected(doc_id, text: str | None) -> tuple:
    """The rule stated plainly, with one unit per code point."""
    text = text or ""
    h = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i: i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_cut_and_restored(spark, docs, corpus, no_docs):
    # Made-up texts with marks, parts of marks and characters of several bytes.
    odd = [(300 + i, t) for i, t in enumerate(["a<P>b", "<<S", "S><", "🙂", "é" * 50, "<P<S<M" * 9, "x\0y\r\n"])]
    rows = [r[:2] for r in corpus] + odd
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "id long, text string, form string")
    got = fill_in_middle(frame).withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, (tuple(r)[:6] for r in got))) == sorted(str((i, *expected(i, t))) for i, t in rows)
    assert sorted(str((r.id, r.back)) for r in got) == sorted(str((i, t or "")) for i, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(no_docs.select("id", "text")).count() == 0


def test_words_are_not_cut(spark):
    how = MiddleForm(unit=r"\S+\s*", plain=0, seed=5)
    text = " ".join(f"word{i}" for i in range(400))
    frame = spark.createDataFrame([(i, text) for i in range(30)], "id long, text string")
    for r in fill_in_middle(frame, how).collect():
        assert r.n == 400
        assert text[r.prefix_chars:].startswith("word") or r.prefix_chars == len(text)
        assert text[r.prefix_chars + r.middle_chars:][:4] in ("word", "")


def test_stored_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = cut_documents(spark, small_dir).collect()
    sha = lambda t: sha256(t.encode()).hexdigest()
    assert {tuple(r) for r in got} == {
        (i, *e[:4], sha(e[4]), sha(t or "")) for i, t in texts.items() for e in [expected(i, t)]
    }
