"""Notices that withdraw or correct published portfolio readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsettle.config import HOURLY_KEY
from gridsettle.functions.parsing import decimal_comma, instant


def standing_notices(notices: DataFrame) -> DataFrame:
    """The latest notice per series and instant, by issue time and then number: id, at, issued_at, action, value.

    Notices whose time text does not parse are left out.
    """
    latest = F.max(F.struct("issued_at", "notice_id", "action", "value", "delivery_datetime")).alias("latest")
    parsed = notices.withColumn("at", instant("delivery_datetime")).filter(F.col("at").isNotNull())
    return parsed.groupBy("id", "at").agg(latest).select("id", "at", "latest.*")


def corrected_readings(readings: DataFrame, notices: DataFrame) -> DataFrame:
    """Raw portfolio `readings` after `notices`: id, delivery_datetime, value, published_at.

    The latest notice voids what was published for its series and instant up to its
    issue. If it corrects and has a value, that value is a reading published at its
    issue. The order in which notices arrive plays no part.
    """
    standing = standing_notices(notices)
    columns = ["id", "delivery_datetime", "value", "published_at"]
    voided = standing.select("id", "at", "issued_at")
    kept = readings.withColumn("at", instant("delivery_datetime")).join(voided, ["id", "at"], "left").filter(
        F.col("issued_at").isNull() | (F.col("published_at") > F.col("issued_at"))
    )
    stated = standing.filter((F.col("action") == "correct") & decimal_comma("value").isNotNull())
    return kept.select(columns).unionByName(stated.withColumnRenamed("issued_at", "published_at").select(columns))


def changed_hours(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every hour inserted, updated or deleted between two hourly settlements, with P&L and deviation of both."""
    values = [c for c in before.columns if c not in HOURLY_KEY]
    sides = [side.select(*HOURLY_KEY, F.struct(*values).alias(name)) for side, name in ((before, "old"), (after, "new"))]
    both = sides[0].join(sides[1], HOURLY_KEY, "full")
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values])
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(~same, "updated")
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *HOURLY_KEY, "change",
        F.col("old.pnl_balancing_portfolio").alias("pnl_before"), F.col("new.pnl_balancing_portfolio").alias("pnl_after"),
        F.col("old.odchylka_mnozstvi").alias("deviation_before"), F.col("new.odchylka_mnozstvi").alias("deviation_after"),
    )
