"""A Merkle manifest of a dataset: every row can be proved to belong to it by a few digests."""

from __future__ import annotations

import re
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import running_totals, stored

RUN = 3  # nodes that one node of the next level covers
LEVELS = 8
BLOCK = RUN**LEVELS  # nodes that a superblock holds at most
STEP = re.compile("([lmr])([0-9a-f]*)")
PROVED = "tree long, place long, id string, node string, subroot string, root string, proof string, folded_root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row: of each value its UTF-8 length, a colon and the value, or a dash for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def subtree(nodes: list[str], tree_size: int) -> list[list[str]]:
    """The levels above the nodes of a superblock, themselves first, as far as the superblock reaches.

    A tree ends at the level with one node. Until then each run of ``RUN`` nodes becomes
    one; the last run may be shorter.
    """
    levels = [nodes]
    while tree_size > 1 and len(levels) <= LEVELS:
        low = levels[-1]
        levels.append([digest("".join(low[i: i + RUN])) for i in range(0, len(low), RUN)])
        tree_size = -(-tree_size // RUN)
    return levels


def proofs(levels: list[list[str]], outer: str) -> list[str]:
    """The proof of each node of a superblock, given that of its top node.

    A proof has one step per level, from the bottom up: the place of the node in its run (l,
    m or r), then the digests of the others in the run.
    """
    above = [outer]
    for level in levels[-2::-1]:
        above = [
            "lmr"[i % RUN] + "".join(level[i - i % RUN: i] + level[i + 1: i - i % RUN + RUN]) + above[i // RUN]
            for i in range(len(level))
        ]
    return above


def fold(node: str, proof: str) -> str:
    """The root to which a leaf and its proof lead."""
    for place, others in STEP.findall(proof):
        cut = 64 * "lmr".index(place)
        node = digest(others[:cut] + node + others[cut:])
    return node


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _levels_up(nodes: DataFrame, name: str) -> list[DataFrame]:
    """Tables of nodes (tree, size, place, node), each the tops of the superblocks of the one before.

    The last has one node per tree. Superblocks are bounded, so a tree of any size is
    reduced by many tasks.
    """

    def top(block: pd.DataFrame) -> pd.DataFrame:
        first = block.iloc[0]
        node = subtree(block.sort_values("place")["node"].tolist(), int(first["size"]))[-1][0]
        return pd.DataFrame({"tree": [first["tree"]], "size": [-(-int(first["size"]) // BLOCK)], "place": [first["block"]], "node": [node]})

    tables = [nodes]
    while (tables[-1].agg(F.max("size")).first()[0] or 0) > 1:
        narrow = _in_blocks(tables[-1].select("tree", "size", "place", "node"))
        tables.append(stored(narrow.groupBy("tree", "block").applyInPandas(top, "tree long, size long, place long, node string"), name))
    return tables


def _proofs_down(tables: list[DataFrame], tops: DataFrame, name: str) -> DataFrame:
    """Proofs of the nodes of the first table, from those of the last (``tops``: tree, place, subroot, root, proof).

    The nodes of each superblock meet the proof of its top node, which brings the outer nodes
    that they need. The same task rebuilds the subtree, joins both parts of every proof and
    folds the claimed leaves.
    """

    def prove(inner: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        inner, above = inner.sort_values("place"), outer.iloc[0]
        levels = subtree(inner["node"].tolist(), int(inner["size"].iloc[0]))
        found = inner[["tree", "place", "id", "node"]].assign(
            subroot=above["subroot"], root=above["root"], proof=proofs(levels, above["proof"])
        )
        folded = [None if c is None else fold(c, p) for c, p in zip(inner["claim"], found["proof"], strict=True)]
        return found.assign(folded_root=pd.Series(folded, found.index, dtype=object))

    none = F.lit(None).cast("string")
    # The last table holds the tops themselves, unless no tree has more than one node.
    for nodes in tables[-2::-1] or tables:
        inner = _in_blocks(nodes if "claim" in nodes.columns else nodes.select("*", none.alias("id"), none.alias("claim")))
        outer = tops.select("tree", F.col("place").alias("block"), "subroot", "root", "proof")
        tops = inner.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(prove, PROVED)
        if nodes is not tables[0]:
            tops = stored(tops, name)
    return tops


def merkle_manifest(leaves: DataFrame, name: str = "manifest") -> DataFrame:
    """Build one tree per group and one over the groups, and prove every leaf.

    ``leaves`` has grp (text), id, leaf (hex digest) and claim, the digest of the row as someone
    else holds it. In a group leaves go by id, those with the same id by digest; groups go by
    name; nulls come first. Every three nodes in a row become one (see :func:`subtree`), until
    one is left: the subroot of the group, and above the groups the root. Returns id, leaf,
    subroot, root, proof (see :func:`proofs`; it leads from the leaf to the root) and
    folded_root, to which claim and proof lead: the root if nothing was changed, null without a
    claim. Repeated rows are leaves of their own. An empty table gives an empty result.
    """
    rows = leaves.select("grp", "id", "leaf", "claim", F.lit(1).cast("long").alias("one"))
    placed = running_totals(rows, [], ["grp", "id", "leaf", "claim"], ["one"], name)
    # A tree is known by the place of its first leaf among all, so trees are in order of their groups.
    groups = placed.groupBy(F.col("grp").alias("g")).agg(F.min("one_before").alias("tree"), F.count("*").alias("size"))
    nodes = stored(placed.join(stored(groups, name), F.col("grp").eqNullSafe(F.col("g"))).select(
        "tree", "size", (F.col("one_before") - F.col("tree")).alias("place"),
        F.col("id").cast("string").alias("id"), F.col("leaf").alias("node"), "claim"
    ), name)
    inside = _levels_up(nodes, name)
    subroots = inside[-1].select("tree", "node", F.lit(1).cast("long").alias("one"))
    ordered = running_totals(subroots, [], ["tree"], ["one"], name)
    count = ordered.count()
    over = stored(ordered.select(
        F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), F.col("one_before").alias("place"),
        F.col("tree").cast("string").alias("id"), "node", F.lit(None).cast("string").alias("claim"),
    ), name)
    above = _levels_up(over, name)
    root = above[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"), F.lit("").alias("proof"))
    proved = stored(_proofs_down(above, root, name), name)
    tops = proved.select(F.col("id").cast("long").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "root", "proof")
    return _proofs_down(inside, tops, name).select(
        F.col("id").cast(leaves.schema["id"].dataType).alias("id"), F.col("node").alias("leaf"), "subroot", "root", "proof", "folded_root"
    )


def verify_documents(docs: DataFrame, name: str = "verify_documents") -> DataFrame:
    """Prove every document, and check the copy at hand (``held_text``) against the manifest of the originals.

    ``docs`` has doc_id, source, lang, n_chars, text and held_text. Returns doc_id, leaf, subroot,
    root and proof_sha256 of the originals, folded_root and verified, whether the copy is the original.
    """
    rest = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select(
        F.col("source").alias("grp"), F.col("doc_id").alias("id"), leaf_digest(*rest, "text").alias("leaf"),
        leaf_digest(*rest, "held_text").alias("claim"),
    )
    return merkle_manifest(leaves, name).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.translate("proof", "lmr", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
