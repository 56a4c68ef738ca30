"""Collected revenue per day, kept current by what changed instead of being counted again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.revenue import is_collected, utc_day

KEYS = ["source", "external_id"]
MOVES = ["removed_cents", "removed_count", "added_cents", "added_count"]


def moved_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per day the collected payments that left it and those that joined it, in cents and in number.

    Both tables hold the same few payments, before and after a change. One that is collected on
    the same day with the same amount in both moves nothing.
    """
    place = F.when(is_collected(F.col("status")), F.struct(utc_day(F.col("occurred_at")).alias("day"), F.col("amount_cents").alias("cents")))
    both = before.select(*KEYS, place.alias("old")).join(after.select(*KEYS, place.alias("new")), KEYS, "full_outer")
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    row = lambda day, *values: F.struct(day.alias("day"), *[v.alias(n) for v, n in zip(values, MOVES, strict=True)])
    moves = F.array(row(F.col("old.day"), F.col("old.cents"), one, none, none), row(F.col("new.day"), none, none, F.col("new.cents"), one))
    moved = both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.inline(moves)).where("day IS NOT NULL")
    return moved.groupBy("day").agg(*[F.sum(m).alias(m) for m in MOVES])


def updated_totals(totals: DataFrame, moved: DataFrame) -> DataFrame:
    """Daily totals (day, total_cents, txn_count) after the moves. Days without payments have no row."""
    change = moved.select("day", F.expr("added_cents - removed_cents AS total_cents"), F.expr("added_count - removed_count AS txn_count"))
    return totals.unionByName(change).groupBy("day").agg(
        F.sum("total_cents").alias("total_cents"), F.sum("txn_count").alias("txn_count")
    ).where("txn_count <> 0")
