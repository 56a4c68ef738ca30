"""Scalar column helpers that reproduce the coercions the feeds rely on.

Everything here is a native Spark expression (no Python UDF), so it runs inside
whole-stage code generation and is safe under ANSI mode: every fallible step is a
``try_*`` form that yields NULL, and callers turn NULL-from-non-NULL into a reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that ECMAScript's String.prototype.trim removes (WhiteSpace and
# LineTerminator): tab, line feed, vertical tab, form feed, carriage return,
# space, no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space and the byte order mark. Spark's one-argument trim() only
# strips the space character.
JS_WHITESPACE_CHARS = (
    "\t\n\u000b\f\r \u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# Optional sign, digits, optional fraction and exponent: the longest such prefix
# is what a decimal-text parser such as parseFloat reads.
DECIMAL_PREFIX = r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)"

# Seconds since the epoch of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z,
# the range a Spark TIMESTAMP can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# A date, or a date and a time with an optional offset.
ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"

# Text pattern of an instant with milliseconds and a 'Z' suffix.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def js_trim(c: Column) -> Column:
    """Strip leading and trailing whitespace the way JavaScript's trim() does (no regex involved)."""
    return F.btrim(c, F.lit(JS_WHITESPACE_CHARS))


def js_trim_start(c: Column) -> Column:
    """Strip leading whitespace only (what parseFloat skips)."""
    return F.ltrim(c, F.lit(JS_WHITESPACE_CHARS))


def integer_text(c: Column) -> Column:
    """BIGINT of a text that, after trimming whitespace, is digits with an optional '-'; else NULL."""
    t = js_trim(c)
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """TIMESTAMP of an epoch-seconds BIGINT, NULL outside the representable range."""
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)
    )


def iso_instant(c: Column) -> Column:
    """TIMESTAMP of ISO-8601 text (offsets converted to UTC, bare dates at UTC midnight); NULL when unparsable.

    Only full dates, with or without a time, are read: Spark's cast alone would take
    '12:30' for today and '123456' for a year. A second pattern accepts instants written
    without seconds ('2026-06-17T09:00Z'), which date parsers of the feeds accept too.
    """
    return F.when(c.rlike(ISO_TEXT), F.coalesce(
        c.try_cast("timestamp"),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mmXXX")),
    ))


def decimal_text_to_cents(c: Column) -> Column:
    """Cents of a decimal text read like parseFloat: leading whitespace skipped, longest numeric prefix.

    The value is scaled in IEEE double and rounded half up with floor(x*100 + 0.5),
    so '1.005' gives 100 (not 101 as exact decimal rounding would). NULL when the
    text has no numeric prefix ('' or 'n/a') or the result does not fit a BIGINT.
    """
    num = F.regexp_extract(js_trim_start(c), DECIMAL_PREFIX, 1)
    x = F.when(num != "", num.try_cast("double")) * F.lit(100.0) + F.lit(0.5)
    return F.when(F.abs(x) < F.lit(9.2e18), F.floor(x).cast("bigint"))


def record_key(source: Column | str, external_id: Column) -> Column:
    """Idempotency key: lowercase hex SHA-256 of 'source|external_id'."""
    src = F.lit(source) if isinstance(source, str) else source
    return F.sha2(F.concat(src, F.lit("|"), external_id), 256)


def iso_millis(ts: Column) -> Column:
    """ISO-8601 text with milliseconds and 'Z' of a UTC timestamp."""
    return F.date_format(ts, ISO_MILLIS)


def truncate(c: Column, n: int) -> Column:
    """First n characters of a text (NULL stays NULL)."""
    return F.substring(c, 1, n)
