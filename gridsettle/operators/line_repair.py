"""Repair of revision files whose lines got out of step with the clock.

A file should hold one line for each hour of its days. A lost or repeated line shifts
every later hour of a file that is stamped by position. Here lines are matched to the
hours that they name, in order, so that as many as possible keep an hour.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsettle.config import MARKET_TZ
from gridsettle.functions.ids import extract_revision, extract_zone
from gridsettle.functions.timezones import hours_of_local_day
from gridsettle.operators.timeline import keyed_instant

# Runs of days that are matched together; only lines out of order join runs into longer ones.
RUNS_PER_GROUP = 64
# Hours are numbered by day, with room for the longest.
HOURS = 32


def match_lines(spans: list[tuple[int, int]]) -> list[int | None]:
    """Match lines to hours in rising order, as many as possible; the first choices win.

    Line i may take any hour from spans[i][0] to spans[i][1]; an empty span fits none.
    Among the best matchings, the first line that differs is matched rather than not,
    and then to the earlier hour.

    Going backwards, `last` holds, for each number of matches, the latest hour from which
    the lines seen so far still reach it. A line changes few of these, and the changes
    are taken back one line at a time on the way forward.
    """
    last: list[int] = []  # negated, so that it rises
    changes: list[list[tuple[int, int | None]]] = []

    def reachable(hour: int) -> int:
        return bisect_right(last, -hour)

    for low, high in reversed(spans):
        own: list[tuple[int, int | None]] = []
        # From the most matches down, so that each step still sees the entry before it unchanged.
        for n in range(reachable(low + 1), -1, -1) if low <= high else ():
            hour = min(high, -last[n - 1] - 1) if n else high
            if n == len(last):
                own.append((n, None))
                last.append(-hour)
            elif -last[n] < hour:
                own.append((n, last[n]))
                last[n] = -hour
            elif hour == high:
                break
        changes.append(own)

    matched: list[int | None] = []
    hour = 0
    for low, high in spans:
        best = reachable(hour)
        for n, before in reversed(changes.pop()):
            if before is None:
                last.pop()
            else:
                last[n] = before
        first = max(hour, low)
        if first <= high and 1 + reachable(first + 1) == best:
            matched.append(first)
            hour = first + 1
        else:
            matched.append(None)
    return matched


def _in_groups(lines: DataFrame) -> DataFrame:
    """Add `group`: runs of days of a file that no line before or after them belongs to.

    Normally each day is a run of its own. Days are cut apart where all lines of earlier
    days come before all lines of later ones; this is decided on one row per file and day.
    """
    days = lines.groupBy("file_name", "day").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    in_file = Window.partitionBy("file_name").orderBy("day")
    before = F.max("last").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min("first").over(in_file.rowsBetween(0, Window.unboundedFollowing))
    cuts = days.withColumn("cut", F.coalesce(before < after, F.lit(True)).cast("int"))
    runs = F.floor(F.sum("cut").over(in_file) / RUNS_PER_GROUP)
    return lines.join(cuts.select("file_name", "day", runs.alias("group")), ["file_name", "day"])


def repair_lines(typed: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Give every line of typed extract rows its true hour, and list lost hours and surplus lines.

    Returns file_name, line_no, balance_zone, revision, status, delivery_start and value. A
    line is `kept` with its hour or `surplus` without one. An hour of the file's days
    without a line is `lost` and has no line_no. A line without an hour number may take
    any hour of its day. The stored order of rows and copies of lines change nothing.
    """
    lines = typed.dropDuplicates(["file_name", "line_no"]).withColumn("n_hours", hours_of_local_day("day", tz))
    day = F.datediff("day", F.lit("1900-01-01").cast("date")) * HOURS
    fits = F.col("hour").isNull() | F.col("hour").between(1, F.col("n_hours"))
    spans = lines.withColumns({
        "low": F.when(fits, day + F.coalesce("hour", F.lit(1))).otherwise(1),
        "high": F.when(fits, day + F.coalesce("hour", "n_hours")).otherwise(0),
    })

    def match(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("line_no")
        hours = match_lines(list(zip(group["low"].tolist(), group["high"].tolist(), strict=True)))
        return group.assign(hour_no=pd.array(hours, "Int64"))[["file_name", "line_no", "day", "value", "hour_no"]]

    schema = f"file_name string, line_no {typed.schema['line_no'].dataType.simpleString()}, day date, value double, hour_no long"
    columns = ["file_name", "line_no", "day", "value", "low", "high", "group"]
    matched = _in_groups(spans).select(columns).groupBy("file_name", "group").applyInPandas(match, schema)
    matched = matched.withColumn("hour", (F.col("hour_no") % HOURS).cast("int"))
    extent = typed.groupBy("file_name").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    due = extent.select("file_name", F.explode(F.sequence("first", "last")).alias("day"))
    due = due.select("file_name", "day", F.explode(F.sequence(F.lit(1), hours_of_local_day("day", tz))).alias("hour"))
    both = matched.withColumn("line", F.lit(True)).join(due.withColumn("due", F.lit(True)), ["file_name", "day", "hour"], "full")
    status = F.when(F.col("line").isNull(), "lost").when(F.col("due").isNull(), "surplus").otherwise("kept")
    return both.select(
        "file_name", "line_no", extract_zone("file_name").alias("balance_zone"), extract_revision("file_name").alias("revision"),
        status.alias("status"), F.when(F.col("due"), keyed_instant("day", "hour", tz)).alias("delivery_start"), "value",
    )
