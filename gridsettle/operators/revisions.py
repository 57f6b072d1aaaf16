"""Best-available system imbalance from revisions of rising precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsettle.config import REVISIONS


def current_revision(stamped: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Per zone and instant, the value of the highest revision that has one.

    `stamped` holds (balance_zone, revision, delivery_start, value) rows of any
    number of revisions; `order` lists revisions from lowest to highest
    precedence. A missing value falls back to lower revisions, an exact 0 wins.
    Instants without any value give no row. One hash aggregation with map-side
    partial aggregation, a maximum per revision, then a coalesce in precedence
    order; two rows of one revision at one instant resolve to their maximum.
    """
    order = order or REVISIONS
    rows = stamped.filter(
        F.col("value").isNotNull() & F.col("revision").isin(order) & F.col("delivery_start").isNotNull()
        & F.col("balance_zone").isNotNull()
    )
    per_revision = [F.max(F.when(F.col("revision") == r, F.col("value"))) for r in reversed(order)]
    return rows.groupBy("balance_zone", "delivery_start").agg(F.coalesce(*per_revision).alias("system_imbalance"))


def align_revisions(stamped: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Side-by-side revision matrix per zone and instant, with the current value.

    One row per (zone, instant) stamped in any file of the zone, including
    instants whose values are all missing (their current value is NULL).
    """
    order = order or REVISIONS
    rows = stamped.filter(F.col("delivery_start").isNotNull() & F.col("balance_zone").isNotNull())
    cols = [
        F.max(F.when(F.col("revision") == r, F.col("value"))).alias(f"value_{r.lower()}") for r in order
    ]
    matrix = rows.groupBy("balance_zone", "delivery_start").agg(*cols)
    return matrix.withColumn(
        "current", F.coalesce(*[F.col(f"value_{r.lower()}") for r in reversed(order)])
    )
