"""Data-quality views: status counts, unmapped statuses, status-mapping review, payload redaction."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.normalize import PAYMENT_KINDS


def payment_status_totals(payments: DataFrame) -> DataFrame:
    """Rows and amount per (source, status) of the unified payments."""
    return payments.groupBy("source", "status").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount_cents").alias("amount_cents")
    )


def unmapped_statuses(payments: DataFrame, limit: int = 50) -> DataFrame:
    """Raw statuses that mapped to UNKNOWN per source: occurrences and the smallest external id as sample.

    Most frequent first (ties by source, then raw status); a bounded top-``limit`` report.
    """
    if not 1 <= int(limit) <= 200:
        raise ValueError("limit must be between 1 and 200")
    return (
        payments.where(F.col("status") == "UNKNOWN")
        .groupBy("source", "raw_status")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("external_id").alias("sample_external_id"))
        .orderBy(F.col("occurrences").desc(), "source", "raw_status")
        .limit(int(limit))
    )


def status_mapping_counts(normalized: DataFrame) -> DataFrame:
    """How raw statuses map to unified statuses per (source, kind) over accepted payment records."""
    return (
        normalized.where(F.col("kind").isin(*PAYMENT_KINDS) & F.col("error").isNull())
        .groupBy("source", "kind", "raw_status", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Member names whose values are personal data or secrets (exact case).
PII_KEYS = frozenset({
    "email", "phone", "card", "card_number", "cardNumber", "address", "addressLine1", "addressLine2", "zip",
    "postal_code", "cvv", "cvc", "ssn", "taxId", "password", "token", "access_token", "refresh_token", "api_key",
})
REDACTED = "[REDACTED]"
# Containers nested deeper than this (the top-level value is level 0; arrays count) are left as they are.
MAX_REDACT_DEPTH = 6


JSON_TOKEN = re.compile(
    r'[ \t\n\r]*(?:("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")'
    r"|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)|([\[\]{},:]))"
)


# A private member name, or an escape that may spell one.
MAY_BE_PRIVATE = re.compile(r'"(?:' + "|".join(sorted(PII_KEYS)) + r')"|\\u')


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def redact_json_text(text: str | None) -> str | None:
    """Redact one JSON document by member name; None when the text is not valid JSON.

    Reads the text token by token and replaces only the redacted values; all else stays
    as written, whatever its depth, number format or escapes. A text that names no private member
    only has to be valid, which the JSON parser of the standard library tells much faster.
    """
    if text is None:
        return None
    if not MAY_BE_PRIVATE.search(text):
        try:
            json.loads(text, parse_int=str, parse_float=str, parse_constant=_refuse)
            return text
        except (ValueError, RecursionError):
            pass  # Not valid, or nested too deeply for that parser: the walk below decides.
    out, copied, at, end = [], 0, 0, len(text.rstrip(" \t\n\r"))
    open_: list[str] = []
    expect, hide = "value", None  # hide: (depth, start) of the value being replaced
    while at < end:
        token = JSON_TOKEN.match(text, at)
        if not token or expect == "nothing":
            return None
        string, scalar, sign = token.groups()
        at, start = token.end(), token.start(token.lastindex)
        done = False
        if expect in ("key", "key or end") and string:
            named = json.loads(string) in PII_KEYS and len(open_) <= MAX_REDACT_DEPTH + 1 and hide is None
            expect = "private colon" if named else "colon"
        elif expect in ("colon", "private colon") and sign == ":":
            expect = "private value" if expect == "private colon" else "value"
        elif expect in ("value", "private value", "value or end") and (string or scalar or sign in ("{", "[")):
            if expect == "private value":
                hide = (len(open_), start)
            if sign:
                open_.append(sign)
                expect = "key or end" if sign == "{" else "value or end"
            else:
                done = True
        elif sign == "," and expect == "next":
            expect = "key" if open_[-1] == "{" else "value"
        elif open_ and sign == {"{": "}", "[": "]"}[open_[-1]] and expect in ("next", "key or end", "value or end"):
            open_.pop()
            done = True
        else:
            return None
        if done:
            expect = "next" if open_ else "nothing"
            if hide and hide[0] == len(open_):
                out += [text[copied: hide[1]], f'"{REDACTED}"']
                copied, hide = at, None
    return "".join([*out, text[copied:]]) if expect == "nothing" else None


@F.pandas_udf(T.StringType())
def redact_json(texts: pd.Series) -> pd.Series:
    """Arrow-batched redaction of JSON texts (see :func:`redact_json_text`)."""
    return texts.map(redact_json_text)


def redact_payloads(outbox: DataFrame) -> DataFrame:
    """seq and the redacted raw payload of every outbox row (NULL for invalid JSON)."""
    return outbox.select("seq", redact_json(F.col("raw_payload")).alias("redacted"))


def contacts_sharing_email(contacts: DataFrame) -> DataFrame:
    """E-mail addresses (compared trimmed and lower-cased) held by more than one unified contact.

    Contacts are never merged by e-mail; this report lists the candidates for a
    human review: the normalised address, how many contacts hold it and the
    smallest external id among them.
    """
    key = F.lower(F.trim(F.col("email")))
    return (
        contacts.where(F.col("email").isNotNull() & (F.trim(F.col("email")) != ""))
        .groupBy(key.alias("email_key"))
        .agg(F.count(F.lit(1)).alias("contacts"), F.min("external_id").alias("sample_external_id"))
        .where(F.col("contacts") > 1)
    )
