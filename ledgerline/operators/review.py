"""Reviews of what the tables say: refunds beside charges, late corrections, outdated payments, dead letters over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.drain import error_class
from ledgerline.operators.revenue import is_collected, month_start, utc_day

KEYS = ["source", "external_id"]
RECORD = ["source", "entity", "external_id", "run_id"]


def refunds_against_charges(payments: DataFrame) -> DataFrame:
    """Every refund with the charge it pays back, and what all refunds together leave of that charge.

    Refunds are told by the tag in their payload. Only payloads that can hold it are parsed:
    those with the word itself, or with an escape that could spell it. A charge that is not text
    names none.
    """
    stripe = payments.where("source = 'stripe'")
    raw = F.col("raw")
    parsed = stripe.where(raw.contains("refund") | raw.contains("\\u")).withColumn("json", F.try_parse_json(raw))
    member = lambda name: F.when(
        F.schema_of_variant(F.try_variant_get("json", f"$.{name}", "variant")) == "STRING", F.try_variant_get("json", f"$.{name}", "string")
    )
    refunds = parsed.where(member("__object") == "refund").select("external_id", "status", "amount_cents", member("charge").alias("charge_id"))
    # One row per charge before the join, so a charge with very many refunds is summed in parts.
    paid_back = refunds.where("charge_id IS NOT NULL").groupBy("charge_id").agg(
        F.coalesce(F.sum(F.when(F.col("status") == "REFUNDED", F.col("amount_cents"))), F.lit(0)).alias("refunded_cents")
    )
    charges = stripe.select(F.col("external_id").alias("charge_id"), F.col("amount_cents").alias("charge_cents"), F.col("status").alias("charge_status"))
    known = paid_back.join(charges, "charge_id", "left")
    return refunds.join(known, "charge_id", "left").select(
        "external_id", "status", "amount_cents", "charge_id", "charge_cents", "charge_status", "refunded_cents",
        (F.col("charge_cents") - F.col("refunded_cents")).alias("remaining_cents"),
    )


def revenue_as_known(records: DataFrame) -> DataFrame:
    """How collected revenue of each month looked at the end of later months, where it changed.

    ``records`` are accepted payment rows with seq and created_at. A payment has the values of its
    record of largest seq so far. Records are reduced to one per payment and month first, so
    what follows holds a few rows per payment, however often it was seen.
    """
    value = F.struct("seq", "status", "amount_cents", "occurred_at")
    monthly = records.groupBy(*KEYS, month_start(F.col("created_at")).alias("known_month")).agg(F.max_by(value, "seq").alias("v"))
    so_far = Window.partitionBy(*KEYS).orderBy("known_month")
    place = F.when(is_collected(F.col("now.status")), F.struct(
        month_start(F.col("now.occurred_at")).alias("month"), F.col("now.amount_cents").alias("cents")
    ))
    states = monthly.withColumn("now", F.max("v").over(so_far)).withColumn("new", place)
    states = states.withColumn("old", F.lag("new").over(so_far)).where(~F.col("new").eqNullSafe(F.col("old")))
    row = lambda of, sign: F.struct(F.col(f"{of}.month").alias("revenue_month"), (F.col(f"{of}.cents") * sign).alias("cents"), F.lit(sign).cast("long").alias("n"))
    moves = states.select("known_month", F.inline(F.array(row("old", -1), row("new", 1)))).where("revenue_month IS NOT NULL")
    changes = moves.groupBy("revenue_month", "known_month").agg(F.sum("cents").alias("change_cents"), F.sum("n").alias("change_count"))
    until = Window.partitionBy("revenue_month").orderBy("known_month")
    return changes.where("change_cents <> 0 OR change_count <> 0").select(
        "revenue_month", "known_month", F.sum("change_cents").over(until).alias("total_cents"),
        F.sum("change_count").over(until).alias("total_count"), "change_cents", "change_count",
    )


def behind_source(payments: DataFrame, sightings: DataFrame) -> DataFrame:
    """Payments whose amount or status differs from what their source said last.

    ``sightings`` are accepted payment rows with the time they were seen as created_at.
    """
    newest = sightings.where("external_id IS NOT NULL").groupBy(*KEYS).agg(F.max(F.struct(
        F.col("created_at").alias("seen_at"), F.col("amount_cents").alias("seen_cents"), F.col("status").alias("seen_status")
    )).alias("s"))
    stored = payments.select(*KEYS, F.col("amount_cents").alias("stored_cents"), F.col("status").alias("stored_status"))
    return stored.join(newest, KEYS).where("stored_cents <> s.seen_cents OR stored_status <> s.seen_status").select(
        *KEYS, "stored_cents", "stored_status", "s.seen_cents", "s.seen_status", "s.seen_at"
    )


def dead_letter_trend(dead_letters: DataFrame, outbox: DataFrame) -> DataFrame:
    """Dead letters per day and error class: all, those of records that had failed before, and those consumed since."""
    first = dead_letters.groupBy(*RECORD).agg(F.min("dead_letter_id").alias("first_id"))
    consumed = outbox.where("status = 'consumed'").select(*RECORD, F.lit(True).alias("now_consumed")).distinct()
    # Joined on plain equality, so records without an id or a run match nothing.
    known = first.join(consumed, RECORD, "left")
    return dead_letters.join(known, RECORD, "left").groupBy(
        utc_day(F.col("created_at")).alias("day"), error_class(F.col("error")).alias("error_class")
    ).agg(
        F.count(F.lit(1)).alias("dead_letters"), F.count_if(F.col("dead_letter_id") > F.col("first_id")).alias("repeated"),
        F.count_if(F.coalesce("now_consumed", F.lit(False))).alias("recovered"),
    )
