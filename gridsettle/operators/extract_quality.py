"""Consistency checks of raw revision extracts: day shapes and stamping drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsettle.config import MARKET_TZ
from gridsettle.functions.timezones import hours_of_local_day, local_midnight, plus_hours
from gridsettle.operators.timeline import keyed_instant, line_positions


def extract_day_check(typed: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Local days of each file whose rows do not match the day's 23, 24 or 25 hours.

    A day is reported when its row count differs from the expected hours, when
    an hour 1..expected is absent, or when an hour occurs more than once. Rows
    with a NULL hour count in `rows` only. Two aggregations, both combined
    map-side: per (file, day, hour), then per (file, day).
    """
    per_hour = typed.groupBy("file_name", "day", "hour").agg(F.count(F.lit(1)).alias("n"))
    expected = hours_of_local_day("day", tz)
    in_range = F.col("hour").isNotNull() & (F.col("hour") >= 1) & (F.col("hour") <= expected)
    per_day = per_hour.groupBy("file_name", "day").agg(
        F.sum("n").alias("rows"),
        F.count(F.when(in_range, F.lit(1))).alias("_present"),
        F.count(F.when(F.col("hour").isNotNull() & (F.col("n") > 1), F.lit(1))).alias("_repeated"),
    )
    checked = per_day.select(
        "file_name",
        "day",
        "rows",
        expected.alias("expected"),
        (expected - F.col("_present")).cast("int").alias("missing_hours"),
        F.col("_repeated").cast("int").alias("repeated_hours"),
    )
    return checked.filter(
        (F.col("rows") != F.col("expected")) | (F.col("missing_hours") > 0) | (F.col("repeated_hours") > 0)
    )


def extract_position_drift(typed: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Per file: rows whose positional stamp differs from the day-and-hour stamp.

    Both stamps come from one pass over the positioned rows, so no join is needed.
    """
    positioned = line_positions(typed)
    positional = plus_hours(local_midnight("first_day", tz), F.col("position"))
    keyed = keyed_instant("day", "hour", tz)
    rows = positioned.select(
        "file_name", "line_no",
        F.unix_seconds(positional).alias("_pos"), F.unix_seconds(keyed).alias("_key"),
    )
    differs = F.col("_key").isNull() | (F.col("_key") != F.col("_pos"))
    return rows.groupBy("file_name").agg(
        F.count(F.when(differs, F.lit(1))).alias("differing"),
        F.min(F.when(differs, F.col("line_no"))).cast("int").alias("first_line"),
        F.coalesce(F.max(F.abs(F.col("_pos") - F.col("_key")) / 3600), F.lit(0)).cast("bigint").alias(
            "max_shift_hours"),
    )
