"""Keyed upserts of unified rows: last processed wins per (source, external_id).

Parquet has no row-level MERGE, so an upsert is expressed as relational algebra:
the batch is first collapsed to one row per key with ``max_by(struct, seq)`` (a
partial aggregate, so a hot key is combined map-side before the shuffle), then
full-outer-joined with the current table on the key. Each side holds each key at
most once, so the join cannot fan out or skew on a hot key. The merged table is
written to a new location and read back; a retried write produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.normalize import payment_rows

PAYMENT_VALUE_COLUMNS = ("amount_cents", "currency", "status", "raw_status", "raw", "occurred_at")
PARTIAL_UPDATE_COLUMNS = ("amount_cents", "status", "raw_status")
MERGED_PAYMENT_COLUMNS = (
    "idempotency_key", "source", "external_id", "amount_cents", "currency", "status", "raw_status", "raw",
    "occurred_at", "ingested_at", "updated_at", "action",
)


def latest_by(df: DataFrame, keys: list[str], order: str | Column, columns: list[str]) -> DataFrame:
    """One row per key: the given columns from the row with the largest ``order`` value."""
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*columns), order).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def payment_batch(normalized_pending: DataFrame) -> DataFrame:
    """Accepted payment rows of the pending outbox rows, one per (source, external_id): largest seq wins."""
    rows = payment_rows(normalized_pending)
    return latest_by(
        rows, ["source", "external_id"], "seq",
        ["seq", "idempotency_key", "amount_cents", "currency", "status", "raw_status", "raw", "occurred_at"],
    )


def merge_payments(payments: DataFrame, batch: DataFrame, now: Column | None = None,
                   update_columns: tuple[str, ...] = PAYMENT_VALUE_COLUMNS) -> DataFrame:
    """The payments table after merging a batch keyed by (source, external_id).

    Keys only in payments: unchanged. Keys only in the batch: inserted with
    ingested_at = updated_at = ``now``. Keys in both: ``update_columns`` take the
    batch values whatever their freshness, idempotency_key and ingested_at stay,
    updated_at = ``now``. ``action`` tells which case applied.

    The large table is never shuffled for a small batch: payments is joined
    LEFT to the batch (AQE broadcasts the batch once its runtime size is known to
    be under the broadcast threshold, and falls back to a sort-merge join above
    it), and the inserted keys are the batch minus the keys payments holds, found
    with a semi-join whose build side is again the batch.
    """
    now = now if now is not None else F.current_timestamp()
    keys = ["source", "external_id"]
    new = batch.select(*keys, F.struct("idempotency_key", *PAYMENT_VALUE_COLUMNS).alias("new"))
    existing = payments.join(new, keys, "left")
    hit = F.col("new").isNotNull()

    def pick(c: str) -> Column:
        return F.when(hit, F.col(f"new.{c}")).otherwise(F.col(c)) if c in update_columns else F.col(c)

    merged_existing = existing.select(
        "idempotency_key", *keys, *[pick(c).alias(c) for c in PAYMENT_VALUE_COLUMNS], "ingested_at",
        F.when(hit, now).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(hit, "updated").otherwise("unchanged").alias("action"),
    )
    held = payments.select(*keys).join(batch.select(*keys), keys, "left_semi")
    inserted = new.join(held, keys, "left_anti").select(
        "new.idempotency_key", *keys, *[F.col(f"new.{c}").alias(c) for c in PAYMENT_VALUE_COLUMNS],
        now.alias("ingested_at"), now.alias("updated_at"), F.lit("inserted").alias("action"),
    )
    return merged_existing.unionByName(inserted)


def upsert_counts(merged: DataFrame) -> DataFrame:
    """Inserted and updated key counts of a merge."""
    return merged.agg(
        F.count_if(F.col("action") == "inserted").alias("inserted"),
        F.count_if(F.col("action") == "updated").alias("updated"),
    )


def replay_difference(once: DataFrame, twice: DataFrame) -> DataFrame:
    """rows_once, rows_twice and the number of keys whose stored values differ between two merges."""
    compared = ("idempotency_key", "amount_cents", "currency", "status", "raw_status", "occurred_at", "ingested_at")
    a = once.select("source", "external_id", F.struct(*compared).alias("a"), F.lit(1).alias("in_a"))
    b = twice.select("source", "external_id", F.struct(*compared).alias("b"), F.lit(1).alias("in_b"))
    j = a.join(b, ["source", "external_id"], "full_outer")
    differs = ~F.col("a").eqNullSafe(F.col("b"))
    return j.agg(
        F.count(F.col("in_a")).alias("rows_once"),
        F.count(F.col("in_b")).alias("rows_twice"),
        F.count_if(differs).alias("changed"),
    )


def latest_accepted(normalized: DataFrame, kinds: tuple[str, ...], columns: list[str]) -> DataFrame:
    """Unified rows rebuilt from the log: per (source, external_id) the accepted row with the largest seq.

    Also returns first_seq (smallest accepted seq: the first insert, which fixes
    ingested_at) and versions (number of accepted rows of the key).
    """
    rows = normalized.where(F.col("kind").isin(*kinds) & F.col("error").isNull())
    return (
        rows.groupBy("source", "external_id")
        .agg(
            F.max_by(F.struct(*columns), "seq").alias("_latest"),
            F.min("seq").alias("first_seq"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select("source", "external_id", "_latest.*", "first_seq", "versions")
    )


def latest_outbox_per_key(outbox: DataFrame) -> DataFrame:
    """Per (source, entity, external_id): the outbox row with the largest seq and the number of versions."""
    return (
        outbox.groupBy("source", "entity", "external_id")
        .agg(F.max_by(F.struct("seq", "run_id", "status"), "seq").alias("_l"), F.count(F.lit(1)).alias("versions"))
        .select("source", "entity", "external_id", "_l.seq", "_l.run_id", "_l.status", "versions")
    )
