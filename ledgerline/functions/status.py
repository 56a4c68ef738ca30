"""Allow-list mapping of raw feed statuses to the six unified payment statuses.

Lookups are exact and case-sensitive on the raw status after JavaScript-style
trimming; anything not listed maps to UNKNOWN (allow-list, never exclusion).
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import js_trim

COLLECTED = "COLLECTED"
REFUNDED = "REFUNDED"
FAILED = "FAILED"
PENDING = "PENDING"
VOIDED = "VOIDED"
UNKNOWN = "UNKNOWN"
PAYMENT_STATUSES = (COLLECTED, REFUNDED, FAILED, PENDING, VOIDED, UNKNOWN)

# Payment-processor charge statuses -> unified status.
CHARGE_STATUS_MAP = {
    "succeeded": COLLECTED,
    "paid": COLLECTED,
    "processing": PENDING,
    "requires_payment_method": PENDING,
    "requires_confirmation": PENDING,
    "requires_action": PENDING,
    "requires_capture": PENDING,
    "canceled": VOIDED,
    "failed": FAILED,
}

# Payment-processor refund statuses -> unified status.
REFUND_STATUS_MAP = {
    "succeeded": REFUNDED,
    "pending": PENDING,
    "failed": FAILED,
    "canceled": VOIDED,
    "requires_action": PENDING,
}

# CRM deal stages -> unified status.
DEAL_STATUS_MAP = {
    "closedwon": COLLECTED,
    "paid": COLLECTED,
    "completed": COLLECTED,
    "closedlost": FAILED,
    "appointmentscheduled": PENDING,
    "qualifiedtobuy": PENDING,
    "presentationscheduled": PENDING,
    "decisionmakerboughtin": PENDING,
    "contractsent": PENDING,
}

STATUS_MAPS = {"charge": CHARGE_STATUS_MAP, "refund": REFUND_STATUS_MAP, "deal": DEAL_STATUS_MAP}


def _map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def map_status(raw_status: Column, kind: str) -> Column:
    """Unified status of a raw status for one record kind ('charge', 'refund' or 'deal')."""
    return F.coalesce(F.try_element_at(_map_literal(STATUS_MAPS[kind]), js_trim(raw_status)), F.lit(UNKNOWN))
