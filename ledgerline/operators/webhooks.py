"""Payment webhook deliveries: routing to charge / refund records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Webhook event types that carry a charge, and those that carry a refund.
CHARGE_TYPES = ("charge.succeeded", "charge.updated", "charge.failed", "charge.captured", "charge.pending",
                "charge.refunded")
REFUND_TYPES = ("refund.created", "refund.updated")
DELIVERY_KEY = ("event_id", "received_at", "delivery_attempt")


def webhook_kind(type_col: Column) -> Column:
    return F.when(type_col.isin(*CHARGE_TYPES), "charge").when(type_col.isin(*REFUND_TYPES), "refund")


def route(deliveries: DataFrame) -> DataFrame:
    """Routed deliveries: kind 'charge' or 'refund', the object's id; other types dropped.

    The embedded refund list of a charge.refunded event is not expanded.
    """
    return (
        deliveries.withColumn("kind", webhook_kind(F.col("type")))
        .where(F.col("kind").isNotNull())
        .withColumn("external_id", F.col("data.object.id"))
    )


def routed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Distinct routed deliveries (exact repeated rows count once)."""
    return route(deliveries).select(*DELIVERY_KEY, "type", "kind", "external_id").dropDuplicates()


def webhook_payload(kind: Column) -> Column:
    """The delivered object as JSON text; refunds are tagged with "__object":"refund"."""
    o = F.col("data.object")
    obj = F.to_json(o)
    tagged = F.to_json(F.struct(*[o[f].alias(f) for f in ("id", "object", "amount", "currency", "status", "created",
                                                            "customer", "charge")],
                                F.lit("refund").alias("__object")))
    return F.when(kind == "refund", tagged).otherwise(obj)


def delivery_run_id(c_event: Column, c_received: Column, c_attempt: Column) -> Column:
    """A run id unique to one delivery, derived from its identity so replays reproduce it."""
    h = F.sha2(F.concat_ws("|", c_event, c_received.cast("string"), c_attempt.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
                       F.substring(h, 21, 12))


def outbox_rows(routed: DataFrame) -> DataFrame:
    """Outbox records of routed deliveries: each delivery its own single-record run, pending."""
    return routed.select(
        *DELIVERY_KEY,
        F.lit("stripe").alias("source"), F.lit("payments").alias("entity"), "external_id",
        F.lit("pending").alias("status"), F.lit(0).alias("attempts"), (F.col("kind") == "refund").alias("is_refund"),
        delivery_run_id(F.col("event_id"), F.col("received_at"), F.col("delivery_attempt")).alias("run_id"),
        webhook_payload(F.col("kind")).alias("raw_payload"),
    )


def delivered_records(deliveries: DataFrame) -> DataFrame:
    """Deliveries (event_id, received_at, delivery_attempt, type, raw_payload) as outbox records for the normaliser.

    The event id stands as the run that brought the record, its arrival as the creation time,
    and the delivery attempt as the seq. Types that report no payment are left out.
    """
    return deliveries.where(webhook_kind(F.col("type")).isNotNull()).select(
        F.col("delivery_attempt").cast("long").alias("seq"), F.lit("stripe").alias("source"), F.lit("payments").alias("entity"),
        F.lit(None).cast("string").alias("external_id"), "raw_payload", F.lit("pending").alias("status"),
        F.lit(0).alias("attempts"), F.lit(None).cast("string").alias("last_error"), F.col("event_id").alias("run_id"),
        F.col("received_at").alias("created_at"), F.lit(None).cast("timestamp").alias("consumed_at"),
    )


def redelivery_conflicts(deliveries: DataFrame) -> DataFrame:
    """Event ids whose deliveries disagree on the event type or the delivered object's id.

    A redelivery must repeat the same event; a key reused for another payload would
    be silently collapsed by the id-based dedup, so such keys are listed for review.
    """
    d = deliveries.select("event_id", "type", F.col("data.object.id").alias("object_id"), "received_at").distinct()
    return (
        d.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("type").alias("types"),
            F.count_distinct("object_id").alias("object_ids"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where((F.col("types") > 1) | (F.col("object_ids") > 1))
    )
