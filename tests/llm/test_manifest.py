"""The dataset manifest against a tree built plainly, level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import manifest
from ledgerline.llm.manifest import leaf_digest, merkle_manifest, verify_documents


def h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and for each leaf the other digests of its runs from the bottom up."""
    others: list[list[str]] = [[] for _ in leaves]
    at, level = list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, a in enumerate(at):
            run = a - a % 3
            others[i] += level[run:a] + level[a + 1: run + 3]
        at, level = [a // 3 for a in at], [h(*level[i: i + 3]) for i in range(0, len(level), 3)]
    return level[0], others


def plain_manifest(groups: dict[str | None, list[str]]) -> dict[str, tuple[str, str, str]]:
    """Of each leaf: subroot, root and the digest of its proof."""
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree(groups[g]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    return {
        leaf: (trees[g][0], root, h(*own, *above[i]))
        for i, g in enumerate(names) for leaf, own in zip(groups[g], trees[g][1], strict=True)
    }


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_every_leaf_is_proved(spark, monkeypatch, levels):
    """Groups of many sizes; small superblocks make the trees several superblocks high."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    sizes = {None: 4, "": 1, "b": 3, "é": 28, "z": 100, "a": 2, **{f"host{i}": 1 + i % 5 for i in range(20)}}
    rows = [(g, 10**17 + i, h(str((g, i)))) for g, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "grp string, id long, leaf string")
    # Every fifth copy differs, and some rows have none.
    claim = F.when(F.col("id") % 5 == 0, F.sha2("leaf", 256)).when(F.col("id") % 5 == 1, F.lit(None)).otherwise(F.col("leaf"))
    got = merkle_manifest(frame.withColumn("claim", claim).repartition(5)).collect()
    expected = plain_manifest({g: [r[2] for r in rows if r[0] == g] for g in sizes})
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, h(r.proof.translate(dict.fromkeys(map(ord, "lmr"))))) == expected[r.leaf]
        assert (r.folded_root == r.root) is (r.id % 5 > 1) and (r.folded_root is None) is (r.id % 5 == 1)


def test_documents_with_odd_rows(spark, docs, corpus, no_docs):
    own = docs.select("doc_id", "text", "lang", "source", F.lit(7).alias("n_chars"), "shard")
    held = own.withColumn("held_text", F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text")))
    got = verify_documents(held).collect()
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves: dict = {}
    for row in sorted(corpus, key=lambda r: (r[0] is not None, r[0] or 0)):
        leaves.setdefault(row[3], []).append((row[0], h(*map(text, (row[0], row[3], row[2], 7, row[1])))))
    # Leaves with one id go by digest.
    ordered = {g: [x for _, x in sorted(v, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))] for g, v in leaves.items()}
    expected = plain_manifest(ordered)
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == sorted((k, *v) for k, v in expected.items())
    assert [r.doc_id for r in got if not r.verified] == [5]
    assert verify_documents(no_docs.select("doc_id", "text", "lang", "source", F.lit(7).alias("n_chars"), F.col("text").alias("held_text"))).count() == 0


def test_leaf_tells_null_from_a_dash(spark):
    rows = spark.createDataFrame([(None, "a"), ("-", "a"), ("1:a", None), ("", "a")], "a string, b string")
    assert [r[0] for r in rows.select(leaf_digest("a", "b")).collect()] == [h("-1:a"), h("1:-1:a"), h("3:1:a-"), h("0:1:a")]
