"""Current view of the outbox and merges of unified contacts / events.

Outbox status changes are kept as a log of (seq, status, attempts, last_error,
consumed_at) rows instead of rewriting the outbox: the current outbox is the
stored rows overlaid with their latest change, so rows appended while a drain
runs are never lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATE_COLUMNS = ("status", "attempts", "last_error", "consumed_at")


def state_changes(next_rows: DataFrame, version: int) -> DataFrame:
    """Outbox state-change rows (seq, version, status, attempts, last_error, consumed_at)."""
    return next_rows.select("seq", F.lit(version).alias("version"), *STATE_COLUMNS)


def current_outbox(outbox: DataFrame, changes: DataFrame, order: str = "version") -> DataFrame:
    """The outbox with each row's latest state change applied, and ``changes``, how many it had.

    The change with the largest ``order`` value sets all state columns, nulls included.
    Rows without a change stay as stored; changes of unknown rows are ignored.
    """
    latest = changes.groupBy("seq").agg(
        F.max_by(F.struct(*STATE_COLUMNS), order).alias("chg"), F.count(F.lit(1)).alias("changes")
    )
    j = outbox.join(latest, "seq", "left")
    has = F.col("changes").isNotNull()
    return j.select(
        *[F.when(has, F.col(f"chg.{c}")).otherwise(F.col(c)).alias(c) if c in STATE_COLUMNS else F.col(c)
          for c in outbox.columns],
        F.coalesce("changes", F.lit(0).cast("long")).alias("changes"),
    )


def merge_unified(current: DataFrame | None, batch: DataFrame, value_columns: list[str],
                  now: Column | None = None) -> DataFrame:
    """Merge a batch (one row per (source, external_id)) into a unified table; last processed wins.

    Existing keys keep idempotency_key and ingested_at and take the batch values;
    new keys are inserted with ingested_at = ``now``. As for payments, the current
    table is joined LEFT to the batch and new keys are found with a semi-join whose
    build side is the batch, so a small batch never shuffles the table.
    """
    now = now if now is not None else F.current_timestamp()
    keys = ["source", "external_id"]
    new = batch.select(*keys, F.struct("idempotency_key", *value_columns).alias("new"))
    fresh = new
    parts = []
    if current is not None:
        hit = F.col("new").isNotNull()
        existing = current.join(new, keys, "left").select(
            "idempotency_key", *keys,
            *[F.when(hit, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in value_columns],
            "ingested_at", F.when(hit, now).otherwise(F.col("updated_at")).alias("updated_at"),
        )
        parts.append(existing)
        held = current.select(*keys).join(batch.select(*keys), keys, "left_semi")
        fresh = new.join(held, keys, "left_anti")
    parts.append(fresh.select(
        "new.idempotency_key", *keys, *[F.col(f"new.{c}").alias(c) for c in value_columns],
        now.alias("ingested_at"), now.alias("updated_at"),
    ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_changes(stored: DataFrame, changes: DataFrame, value_columns: Sequence[str], order: str = "change_id") -> DataFrame:
    """A unified table with a log of merged changes folded in, in the table's layout.

    A key takes its values from its change of largest ``order``. What is fixed at the first
    insert (idempotency_key, ingested_at) stays as stored, or comes from the first change
    of a new key. The log is reduced to one row per key first and is the build side of
    every join, so a small log never shuffles the table.
    """
    keys = ["source", "external_id"]
    folded = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns, "merged_at"), order).alias("new"),
        F.min_by(F.struct("idempotency_key", "merged_at"), order).alias("first"),
    )
    hit = F.col("new").isNotNull()
    kept = stored.join(folded, keys, "left").select(
        "idempotency_key", *keys, *[F.when(hit, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in value_columns],
        "ingested_at", F.when(hit, F.col("new.merged_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    held = stored.select(*keys).join(folded.select(*keys), keys, "left_semi")
    added = folded.join(held, keys, "left_anti").select(
        "first.idempotency_key", *keys, *[F.col(f"new.{c}").alias(c) for c in value_columns],
        F.col("first.merged_at").alias("ingested_at"), F.col("new.merged_at").alias("updated_at"),
    )
    return kept.unionByName(added)


def beside_changes(stored: DataFrame, changes: DataFrame, order: str = "change_id") -> DataFrame:
    """Stored rows and the log of their changes as one table, for :func:`folded_in_place`; stored rows have no ``order``."""
    times = {"ingested_at": F.col("merged_at"), "updated_at": F.col("merged_at")}
    return stored.withColumn(order, F.lit(None).cast("long")).unionByName(changes.withColumns(times).drop("merged_at"))


def folded_in_place(rows: DataFrame, place: list[str], value_columns: Sequence[str], order: str = "change_id") -> DataFrame:
    """As :func:`with_changes`, for rows that were dealt out by the columns ``place``, which follow from the key.

    Each task finds the rows of a key and their changes together, so a table that is
    rewritten whole moves once. Changes without a full key match no stored row.
    """
    change = F.col(order).isNotNull()
    nameless = F.col("source").isNull() | F.col("external_id").isNull()
    # Stored rows come first, so a change leads only where there is none: it then becomes the row.
    own = Window.partitionBy(*place, "source", "external_id", nameless & change).orderBy(F.col(order).asc_nulls_first())
    whole = own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = rows.withColumns({
        "_new": F.max_by(F.struct(*value_columns, "updated_at"), order).over(whole), "_place": F.row_number().over(own),
    }).where(~change | (F.col("_place") == 1))
    hit = F.col("_new").isNotNull()
    values = {c: F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in (*value_columns, "updated_at")}
    return seen.withColumns(values).drop("_new", "_place", order)
