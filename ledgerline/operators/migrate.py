"""Upgrade of stored unified rows to the newer layout.

contacts gain ``phone`` (NULL) and names default to ''; events gain
``description`` (NULL), ``status`` (default 'confirmed') and ``occurred_at``,
``starts_at``/``ends_at`` are renamed ``start_at``/``end_at``, occurred_at is
backfilled from start_at where NULL and NULL titles become ''. Upgrading an
already upgraded table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upgrade_contacts(contacts: DataFrame) -> DataFrame:
    df = contacts
    if "phone" not in df.columns:
        df = df.withColumn("phone", F.lit(None).cast("string"))
    return df.withColumns({
        "first_name": F.coalesce(F.col("first_name"), F.lit("")),
        "last_name": F.coalesce(F.col("last_name"), F.lit("")),
    })


def upgrade_events(events: DataFrame) -> DataFrame:
    df = events
    renames = {old: new for old, new in (("starts_at", "start_at"), ("ends_at", "end_at")) if old in df.columns}
    if renames:
        df = df.withColumnsRenamed(renames)
    if "description" not in df.columns:
        df = df.withColumn("description", F.lit(None).cast("string"))
    if "status" not in df.columns:
        df = df.withColumn("status", F.lit("confirmed"))
    if "occurred_at" not in df.columns:
        df = df.withColumn("occurred_at", F.lit(None).cast("timestamp"))
    return df.withColumns({
        "occurred_at": F.coalesce(F.col("occurred_at"), F.col("start_at")),
        "title": F.coalesce(F.col("title"), F.lit("")),
    })

