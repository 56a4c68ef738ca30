"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import running_totals, stored, table, uniform

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SEED = 17
LEVELS = 40  # of each trait that tells good texts from junk
LABELLED_ROWS = 20_000
PIECE = 100_000  # same rows that one task deals out at a time


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Share the total size among the sources by weight, none above ``MAX_EPOCHS`` times its own size.

    Sources in code-point order, null last, take the weights in turn. What a capped
    source leaves is shared again by weight among the rest until no share is too large.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), set(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit >= MAX_EPOCHS * sizes[s]}
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        targets |= {s: float(MAX_EPOCHS * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def trait_levels(text: str = "text") -> list[Column]:
    """Shares of plain letters (no capitals A-Z) with white space, and of spaces, each as a level from 0 to LEVELS - 1."""
    length = F.greatest(F.length(text), F.lit(1))
    plain = F.length(F.regexp_replace(text, r"[[^\p{L}\s]A-Z]+", ""))
    spaces = F.length(text) - F.length(F.replace(text, F.lit(" ")))
    return [F.least(F.floor(F.coalesce(n / length, F.lit(0.0)) * LEVELS), F.lit(LEVELS - 1)).cast("int") for n in (plain, spaces)]


def quality_weight(docs: DataFrame, labels: DataFrame, text: str = "text") -> Column:
    """How likely a text is good rather than junk, between 0.01 and 1, learned from labelled documents.

    ``labels`` has doc_id and quality (1: good, 0: junk), of which at most about ``LABELLED_ROWS``
    are used. The levels of the text's traits are taken as independent. Without labels all
    texts weigh the same.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", (F.col("quality") == 1).alias("_good")).distinct()
    some = labels.where(uniform("doc_id", seed=SEED) < LABELLED_ROWS / max(1, labels.count()))
    # The labels are bounded by LABELLED_ROWS, the counts by the number of levels.
    seen = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("_good", F.posexplode(F.array(*trait_levels())))
    traits = trait_levels(text)
    counts = [[[0.5] * LEVELS for _ in traits] for _ in range(2)]
    for good, trait, level, n in seen.groupBy("_good", "pos", "col").count().collect():
        counts[good][trait][level] += n
    odds = F.lit(0.0)
    for trait, junk, good in zip(traits, *counts, strict=True):
        ratio = [log(g / sum(good) * sum(junk) / j) for g, j in zip(good, junk, strict=True)]
        odds = odds + F.get(F.array(*map(F.lit, ratio)), trait)
    return F.greatest(1 / (1 + F.exp(-odds)), F.lit(0.01))


def with_draw(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """Add what the draw needs: ``_size`` in words, ``_tie`` to tell rows apart, and the exponential key ``_key``.

    The key is -ln(u) / quality, u being uniform and fixed by id and text, so a rerun draws the same rows.
    Without ``quality`` all documents weigh the same.
    """
    tie = row_tie()
    return docs.select(
        *docs.columns, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("_size"),
        tie.alias("_tie"), (-F.log(uniform(tie, seed=SEED)) / (F.lit(1.0) if quality is None else quality)).alias("_key"),
    )


def mix_plan(drawn: DataFrame, weights: tuple[int, ...] = (1, 2, 3), name: str = "mix") -> tuple[DataFrame, DataFrame]:
    """What to take of each source so that it comes to its target size.

    ``drawn`` has source, _size, _tie and _key. A source whose target is e times its size
    and a rest is taken whole e times. For the rest, rows are taken in key order while
    they fit. One more row, the one whose size is nearest to what is then missing, closes the
    gap if that helps. Returns one row per source, with the first key that does not fit whole
    (``_cut``), and the at most two keys per source of which only ``_some`` rows are taken again,
    since rows that repeat share a key.
    """
    # One number per source reaches the driver, where the mix's weights are set as well.
    sizes = {r[0]: r[1] for r in drawn.groupBy("source").agg(F.sum("_size")).collect()}
    plan = []
    for source, target in source_targets(sizes, weights).items():
        epochs = min(MAX_EPOCHS, int(target / sizes[source] + 1e-9)) if sizes[source] else 1
        plan.append((source, sizes[source], target, epochs, max(0.0, target - epochs * sizes[source])))
    plan = drawn.sparkSession.createDataFrame(
        plan, "_source string, source_size long, target double, _epochs int, _rest double"
    )
    of_source = F.col("source").eqNullSafe(F.col("_source"))
    ranked = running_totals(drawn.select("source", "_key", "_tie", "_size"), ["source"], ["_key", "_tie"], ["_size"], name)
    ranked = ranked.join(plan.select("_source", "_rest").where("_rest > 0"), of_source).withColumn("_at", F.struct("_key", "_tie"))
    end = F.col("_size_before") + F.col("_size")
    fits = end <= F.col("_rest")
    cut = stored(ranked.groupBy("_source").agg(
        F.min(F.when(~fits, F.col("_at"))).alias("_cut"), (F.max("_rest") - F.coalesce(F.max(F.when(fits, end)), F.lit(0))).alias("_gap")
    ), name)
    near = ranked.drop("_source").join(cut, of_source)
    off = F.abs(F.col("_size") - F.col("_gap"))
    some = near.where(fits & (F.col("_at") == F.col("_cut"))).groupBy("_source", "_at").agg(F.count("*").alias("_some"))
    last = near.where(~fits & (off < F.col("_gap"))).groupBy("_source").agg(F.min_by("_at", F.struct(off, "_at")).alias("_at"))
    partly = some.union(last.select("*", F.lit(1).cast("long")))
    # A key of which nothing fits is listed too: its rows are not below the cut, so that changes nothing.
    partly = partly.groupBy("_source", "_at").agg(F.sum("_some").alias("_some"))
    plan = plan.join(cut.select(F.col("_source").alias("_s"), "_cut"), F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s")
    return stored(plan, name), stored(partly, name)


def row_tie() -> Column:
    return F.xxhash64("doc_id", "text")


def with_copies(drawn: DataFrame, plan: tuple[DataFrame, DataFrame], split: DataFrame | None = None) -> DataFrame:
    """Add source_size, target and ``copies`` (0 to 3), how often the mix takes each row.

    Of rows that share a key, and so are the same, as many are taken again as the plan asks for.
    Where ``drawn`` is worked out from texts, ``split`` may give those rows alone (by ``_tie``).
    """
    sources, partly = plan
    keyed = partly.select(F.col("_source").alias("_s"), "_at", "_some")
    of_source = F.col("source").eqNullSafe(F.col("_source"))
    listed = F.col("source").eqNullSafe(F.col("_s")) & (F.struct("_key", "_tie") == F.col("_at"))
    drawn = drawn.drop("source_size", "target", "copies")
    again = F.coalesce(F.struct("_key", "_tie") < F.col("_cut"), (F.col("_rest") > 0) & F.col("_cut").isNull())
    whole = drawn.join(keyed, listed, "left_anti").join(sources, of_source).withColumn("copies", F.col("_epochs") + again.cast("int"))
    # Same rows are counted, not numbered, and dealt out again in pieces, so any number of them is shared by many tasks.
    rows = (drawn if split is None else split).select(*drawn.columns).join(keyed, listed).join(sources, of_source)
    columns = [c for c in rows.columns if c not in ("_s", "_at")]
    same = rows.groupBy("_s", "_at").agg(F.first(F.struct(*columns)).alias("_r"), F.count("*").alias("_n"))
    first_rows = F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(PIECE).cast("long"))
    pieces = stored(same.select("_r.*", "_n", first_rows.alias("_firsts")), "same_rows").select("*", F.explode("_firsts").alias("_first"))
    dealt = pieces.repartition("_first").withColumn("_i", F.explode(F.sequence("_first", F.least(F.col("_first") + PIECE, "_n") - 1)))
    counted = dealt.withColumn("copies", F.col("_epochs") + (F.col("_i") < F.col("_some")).cast("int"))
    return whole.select(*drawn.columns, "source_size", "target", "copies").unionByName(
        counted.select(*drawn.columns, "source_size", "target", "copies")
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted.

    A document's size is its number of white-space separated words (null text: 0). The
    documents without a source are a source of their own. What is taken only in part favours
    documents that look like those labelled as good.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    quality = quality_weight(docs, table(spark, data_dir, "labels"))
    drawn = stored(with_draw(docs, quality).drop("text"), "mix_documents")
    return with_copies(drawn, mix_plan(drawn, name="mix_documents")).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * F.col("copies")).alias("taken")
    )


def mixed_corpus(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The documents in the proportions of the mix: each row as often as it is taken, with its own columns.

    With ``labels`` (doc_id, quality) the draw favours documents that look like those labelled as good.
    Only the draw's narrow columns are sorted and stored; the texts stay where they are read.
    """
    quality = None if labels is None else quality_weight(docs, labels)
    plan = mix_plan(with_draw(docs.select("doc_id", "source", "text"), quality), name="mixed_corpus")
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", "source", "text")
    split = rows.join(plan[1].select("_at._tie"), row_tie() == F.col("_tie"), "left_semi")
    taken = with_copies(with_draw(rows, quality), plan, with_draw(split, quality)).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
