"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import running_totals, table


def balanced_shards(rows: DataFrame, order: list[str], size: str, shards: int, name: str = "shards") -> DataFrame:
    """Cut ``rows``, put in ``order``, into ``shards`` runs of near-equal total ``size``.

    Returns the rows with ``shard`` (from 0) and ``slot`` (from 0, gapless within the
    shard). A row belongs to the shard in which its middle byte falls, so a shard is off
    its equal share by at most half a row at either end. Sizes must be positive and not
    null. Null order values come first; rows that tie in all of ``order`` are
    interchangeable. An empty table gives an empty result.
    """
    rows = rows.drop("shard", "slot", "_one").withColumn("_one", F.lit(1).cast("long"))
    placed = running_totals(rows, [], order, [size, "_one"], name)
    total = rows.agg(F.sum(size)).first()[0] or 1
    shard = F.floor((F.col(f"{size}_before") * 2 + F.col(size)) / F.lit(2.0 * total) * shards)
    placed = placed.withColumn("shard", F.least(shard, F.lit(shards - 1)).cast("int"))
    first = placed.groupBy(F.col("shard").alias("_shard")).agg(F.min("_one_before").alias("_first"))
    # One row per shard, so the broadcast is bounded by the number of shards.
    return placed.join(F.broadcast(first), F.col("shard") == F.col("_shard")).select(
        *[c for c in rows.columns if c != "_one"], "shard", (F.col("_one_before") - F.col("_first")).alias("slot")
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard of every document when the corpus is cut, in order of doc_id, into shards of equal bytes.

    A document weighs its UTF-8 bytes plus 8 for its length field; a null text has no
    bytes. Null ids come first; repeated rows each get a slot of their own.
    """
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = balanced_shards(docs, ["doc_id", "text_crc32", "size"], "size", shards, "shard_documents")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
