"""Hourly stamping of extract rows, and time windows over readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsettle.config import DEFAULT_AS_OF, MARKET_TZ
from gridsettle.functions.timezones import instant_literal, local_midnight, plus_hours, retention_start

# Lines per block when numbering rows of a file; a block is sorted by one task.
POSITION_BLOCK = 8192

STAMPED_COLUMNS = ["file_name", "line_no", "balance_zone", "revision", "delivery_start", "value"]


def line_positions(rows: DataFrame, block: int = POSITION_BLOCK) -> DataFrame:
    """Add `position`, the 0-based rank of `line_no` within its file, and `first_day`.

    Copies of a line (same file and line_no) collapse into one row. Files are cut
    into blocks of `block` consecutive line numbers and each block is ranked on
    its own, so no task ever holds more than one block, however long a file is.
    The ranked rows stay partitioned by block: counting lines per block needs no
    further shuffle, and only the small table of block offsets (a running sum
    over blocks) is exchanged and joined back.
    """
    blocked = rows.withColumn("_block", F.floor(F.col("line_no") / F.lit(block)))
    in_block = Window.partitionBy("file_name", "_block").orderBy("line_no")
    ranked = (
        blocked.withColumn("_prev", F.lag("line_no").over(in_block))
        .withColumn("_rank", F.dense_rank().over(in_block))
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("line_no")))
        .drop("_prev")
    )
    blocks = ranked.groupBy("file_name", "_block").agg(
        F.max("_rank").alias("_lines"), F.min("day").alias("_block_first_day")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("file_name")
    offsets = blocks.select(
        "file_name",
        "_block",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"),
        F.min("_block_first_day").over(whole_file).alias("first_day"),
    )
    return (
        ranked.join(offsets, ["file_name", "_block"], "inner")
        .withColumn("position", F.col("_offset") + F.col("_rank") - 1)
        .drop("_block", "_rank", "_offset")
    )


def hourly_index(typed: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Stamp extract rows by file position.

    Row i of a file (ordered by line_no, from 0) starts local midnight of the
    file's earliest day plus i elapsed hours, so a local day spans 23, 24 or 25
    rows, and a missing or repeated line shifts every later hour of that file.
    """
    positioned = line_positions(typed)
    return positioned.select(
        "file_name",
        "line_no",
        "balance_zone",
        "revision",
        plus_hours(local_midnight("first_day", tz), F.col("position")).alias("delivery_start"),
        "value",
    )


def keyed_instant(day: Column | str, hour: Column | str, tz: str = MARKET_TZ) -> Column:
    """Local midnight of `day` plus `hour - 1` elapsed hours; NULL when either is NULL."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return plus_hours(local_midnight(day, tz), h - 1)


def hourly_index_keyed(typed: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Stamp extract rows from their own day and hour; line order plays no part."""
    return typed.select(
        "file_name",
        "line_no",
        "balance_zone",
        "revision",
        keyed_instant("day", "hour", tz).alias("delivery_start"),
        "value",
    )


def extract_extent(typed: DataFrame) -> DataFrame:
    """Earliest day and row count per extract file; they anchor and size its hourly index."""
    return typed.groupBy("file_name").agg(
        F.first("balance_zone", ignorenulls=True).alias("balance_zone"),
        F.first("revision", ignorenulls=True).alias("revision"),
        F.min("day").alias("first_day"),
        F.count(F.lit(1)).alias("rows"),
    )


def retention_bounds(as_of: str = DEFAULT_AS_OF, tz: str = MARKET_TZ) -> tuple[Column, Column]:
    """Instants (lo, hi) of the retention window that ends at `as_of`."""
    return instant_literal(retention_start(as_of, tz)), instant_literal(as_of)


def retention_window(readings: DataFrame, as_of: str = DEFAULT_AS_OF, time_col: str = "delivery_start",
                     tz: str = MARKET_TZ) -> DataFrame:
    """Keep rows from local 1 January of the year before `as_of` up to `as_of`, both inclusive.

    The bounds are literals, so the filter reaches the scan.
    """
    lo, hi = retention_bounds(as_of, tz)
    t = F.col(time_col)
    return readings.filter((t >= lo) & (t <= hi))


def slice_time_range(hourly: DataFrame, dt_from: str, dt_to: str, time_col: str = "delivery_start") -> DataFrame:
    """Rows with `dt_from <= time <= dt_to`; both bounds carry their offsets."""
    t = F.col(time_col)
    return hourly.filter((t >= instant_literal(dt_from)) & (t <= instant_literal(dt_to)))
