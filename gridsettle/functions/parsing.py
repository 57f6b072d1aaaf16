"""Column expressions that turn exchanged text into typed values.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_comma(text: Column | str) -> Column:
    """Number written with a decimal comma, or NULL when it is missing or malformed.

    The text is trimmed; empty, NaN, NA and null (any case) are missing. The comma
    is the decimal mark and what remains must be a plain decimal number: only
    digits, a sign and one mark may occur, and the strict cast rejects any other
    arrangement of them. A character check is used instead of a regular
    expression because it is several times cheaper per row.
    """
    t = F.trim(_col(text))
    plain = F.translate(t, "0123456789+-.,", "") == ""
    return F.when(plain, F.translate(t, ",", ".").try_cast("double"))


def nan_to_null(value: Column | str) -> Column:
    """A double with NaN turned into NULL, so that max and coalesce skip it."""
    v = _col(value)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def instant(text: Column | str) -> Column:
    """Instant of `yyyy-MM-dd HH:mm:ss` text with an optional `+hh:mm` offset.

    Text with an offset is that instant; text without one is UTC. Anything else
    gives NULL, including a `Z` suffix. The strict formatter must consume the
    whole text, so an attempt with `+00:00` appended only succeeds for text without
    an offset. Text of 19 characters has none and gets it at once, since a failed
    attempt takes longer than a good one.
    The session time zone plays no part.
    """
    t = _col(text)
    zulu = t.endswith("Z") | t.endswith("z")
    bare = F.length(t) == 19
    in_utc = F.concat(t, F.lit("+00:00"))
    return F.when(~zulu, F.coalesce(
        F.try_to_timestamp(F.when(bare, in_utc).otherwise(t), F.lit(_FORMAT)),
        F.when(~bare, F.try_to_timestamp(in_utc, F.lit(_FORMAT))),
    ))


def instant_text_range(text: Column | str, lo: str, hi: str) -> Column:
    """Cheap test that time text may lie between the instants `lo` and `hi`.

    Compares the raw text with day bounds widened by one day on each side, which
    covers every UTC offset; exact bounds are applied after parsing. A plain
    string range can be checked against Parquet statistics.
    """
    from datetime import timedelta

    from gridsettle.functions.timezones import parse_instant_param

    low = (parse_instant_param(lo) - timedelta(days=1)).strftime("%Y-%m-%d")
    high = (parse_instant_param(hi) + timedelta(days=2)).strftime("%Y-%m-%d")
    t = _col(text)
    return (t >= F.lit(low)) & (t < F.lit(high))


def delivery_day(text: Column | str) -> Column:
    """Date of day.month.year text, with or without zero padding; NULL if it does not parse."""
    return F.try_to_date(_col(text), "d.M.yyyy")


def delivery_day_strict(text: Column | str) -> Column:
    """Like `delivery_day`, but a text that does not parse fails the job."""
    t = _col(text)
    parsed = delivery_day(t)
    return F.when(
        t.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("delivery day does not parse: "), t)),
    ).otherwise(parsed)
