"""One drain pass over the outbox: outcome per pending row, next outbox state, dead letters, counters.

A drain pass is a pure function of the outbox (already normalised by
:func:`ledgerline.operators.normalize.normalize_outbox`): every pending row is
processed exactly once. A row that normalises (or belongs to an entity the jobs do
not handle) is consumed; a failing row is retried (attempts + 1) until its next
attempt would be the fifth, when it is dead-lettered instead and marked failed.
All outputs are projections of the same normalised frame: no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import truncate

MAX_ATTEMPTS = 5
LAST_ERROR_CHARS = 1000
DLQ_ERROR_CHARS = 2000

CONSUMED, RETRY, DLQ = "consumed", "retry", "dlq"


def outcome(max_attempts: int = MAX_ATTEMPTS) -> Column:
    """Outcome of processing one pending row once: 'consumed', 'retry' or 'dlq'."""
    return (
        F.when(F.col("error").isNull(), F.lit(CONSUMED))
        .when(F.col("attempts") + 1 >= max_attempts, F.lit(DLQ))
        .otherwise(F.lit(RETRY))
    )


def with_outcome(normalized: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Normalised outbox rows with an ``outcome`` column (NULL for rows that are not pending)."""
    return normalized.withColumn(
        "outcome", F.when(F.col("outbox_status") == "pending", outcome(max_attempts))
    )


def drain_outcomes(processed: DataFrame) -> DataFrame:
    """seq, outcome and error of every pending row (error NULL when consumed)."""
    return processed.where(F.col("outcome").isNotNull()).select("seq", "outcome", "error")


def next_outbox_state(processed: DataFrame, now: Column | None = None) -> DataFrame:
    """The whole outbox after the pass, in outbox layout.

    consumed -> status 'consumed', consumed_at set; retry -> still pending,
    attempts + 1, last_error = first 1000 characters; dlq -> status 'failed',
    attempts unchanged, last_error likewise. Other rows are unchanged.
    """
    now = now if now is not None else F.current_timestamp()
    o = F.col("outcome")
    err = truncate(F.col("error"), LAST_ERROR_CHARS)
    return processed.select(
        "seq", "source", "entity", F.col("outbox_external_id").alias("external_id"), "raw_payload",
        F.when(o == CONSUMED, "consumed").when(o == DLQ, "failed").otherwise(F.col("outbox_status")).alias("status"),
        F.when(o == RETRY, F.col("attempts") + 1).otherwise(F.col("attempts")).alias("attempts"),
        F.when(o.isin(RETRY, DLQ), err).otherwise(F.col("last_error")).alias("last_error"),
        "run_id", "created_at",
        F.when(o == CONSUMED, now).otherwise(F.col("consumed_at")).alias("consumed_at"),
    )


def dead_letters(processed: DataFrame, now: Column | None = None) -> DataFrame:
    """Dead-letter rows of the pass: the payload unchanged, retry_count = attempts + 1, error ≤ 2000 chars."""
    now = now if now is not None else F.current_timestamp()
    return processed.where(F.col("outcome") == DLQ).select(
        F.col("seq").alias("outbox_seq"), "source", "entity", F.col("outbox_external_id").alias("external_id"),
        "run_id", F.col("raw_payload").alias("payload"), (F.col("attempts") + 1).alias("retry_count"),
        truncate(F.col("error"), DLQ_ERROR_CHARS).alias("error"), now.alias("created_at"),
    )


COUNTERS = {"consumed": CONSUMED, "failed": RETRY, "dlq": DLQ}


def counter_columns() -> list[Column]:
    """Counts of consumed rows, of those left for a retry (failed) and of dead-lettered ones."""
    return [F.count_if(F.col("outcome") == outcome).alias(name) for name, outcome in COUNTERS.items()]


def drain_counters(outcomes: DataFrame) -> DataFrame:
    """One row with the counts of a pass (see :func:`counter_columns`)."""
    return outcomes.agg(*counter_columns())


def rejected_rows(normalized: DataFrame) -> DataFrame:
    """Every outbox row (any status) whose payload cannot be normalised, with the reason."""
    return normalized.where(F.col("error").isNotNull()).select(
        "seq", "source", "entity", F.col("outbox_external_id").alias("external_id"), "error"
    )


def error_class(last_error: Column) -> Column:
    """Class of a stored error text: 'currency_rejected', the text before its first ':', or 'unknown'."""
    return (
        F.when(last_error.isNull(), F.lit("unknown"))
        .when(last_error.startswith("unsupported_currency") | last_error.contains("CurrencyRejected"),
              F.lit("currency_rejected"))
        .otherwise(F.substring_index(last_error, ":", 1))
    )


def failed_by_error(outbox: DataFrame) -> DataFrame:
    """Dead-lettered outbox rows grouped by (source, entity, error class) with count and newest created_at."""
    return (
        outbox.where(F.col("status") == "failed")
        .groupBy("source", "entity", error_class(F.col("last_error")).alias("error_class"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max("created_at").alias("newest"))
    )


def pending_backlog(outbox: DataFrame) -> DataFrame:
    """Pending rows per (source, entity): count, oldest created_at, rows already retried."""
    return (
        outbox.where(F.col("status") == "pending")
        .groupBy("source", "entity")
        .agg(
            F.count(F.lit(1)).alias("pending"),
            F.min("created_at").alias("oldest_created_at"),
            F.count_if(F.col("attempts") > 0).alias("retried"),
        )
    )


def claim_batch(outbox: DataFrame, n: int = 50) -> DataFrame:
    """The n pending rows with the smallest seq (a bounded top-n, planned as TakeOrderedAndProject)."""
    return (
        outbox.where(F.col("status") == "pending")
        .orderBy("seq")
        .limit(n)
        .select("seq", "source", "entity", "external_id", "raw_payload", "attempts", "run_id")
    )


def settled_state(normalized: DataFrame, now: Column | None = None, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Processed rows in outbox layout as repeated passes leave them, worked out in one.

    What a payload normalises to never changes: a row that normalises is consumed, and any other
    fails until its attempts are used up.
    """
    now, ok = now if now is not None else F.current_timestamp(), F.col("error").isNull()
    return normalized.select(
        "seq", "source", "entity", F.col("outbox_external_id").alias("external_id"), "raw_payload",
        F.when(ok, "consumed").otherwise("failed").alias("status"),
        F.when(ok, F.col("attempts")).otherwise(F.greatest("attempts", F.lit(max_attempts - 1))).alias("attempts"),
        F.when(ok, F.col("last_error")).otherwise(truncate(F.col("error"), LAST_ERROR_CHARS)).alias("last_error"),
        "run_id", "created_at", F.when(ok, now).otherwise(F.col("consumed_at")).alias("consumed_at"),
    )


def settled_from_pass_log(pass_log: DataFrame, initially_pending: DataFrame) -> DataFrame:
    """Where each initially pending row ended, from the log of (seq, pass_no, outcome, attempts_after) of all passes."""
    final = pass_log.groupBy("seq").agg(
        F.max_by(F.struct("outcome", "attempts_after"), "pass_no").alias("last"),
        F.count(F.lit(1)).cast("int").alias("passes"),
    )
    return initially_pending.select("seq").join(final, "seq", "left").select(
        "seq",
        F.when(F.col("last.outcome") == CONSUMED, "consumed").when(F.col("last.outcome") == DLQ, "failed")
        .otherwise("pending").alias("final_status"),
        F.col("last.attempts_after").alias("final_attempts"),
        "passes",
    )
