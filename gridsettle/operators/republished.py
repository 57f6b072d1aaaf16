"""Readings that are published more than once: every version of an hour, and latest against largest values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsettle.config import (
    HOURLY_DERIVED,
    HOURLY_INPUTS,
    HOURLY_KEY,
    HOURLY_RENAMES,
    PORTFOLIO_NAMES,
    PRICE_NAMES,
    SEGMENTS,
)
from gridsettle.operators.reports import with_month_end
from gridsettle.operators.reshape import pivot_max
from gridsettle.operators.settlement import ZONE_HOUR, filled_inputs, price_hours


def known_spans(states: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Merge successive equal states of each key into spans from `known_from` until before `known_to`.

    `states` holds the values of `columns` from each `known_from` on. The last span of a
    key has no `known_to`.
    """
    in_time = Window.partitionBy(*keys).orderBy("known_from")
    state = F.struct(*columns)
    changed = states.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_time))).filter(~F.col("_same"))
    return changed.select(*keys, "known_from", F.lead("known_from").over(in_time).alias("known_to"), *columns)


def _known_maxima(readings: DataFrame, keys: list[str], names: list[str], aliases: dict[str, str], parts: int | None) -> DataFrame:
    """Spans of the largest value published so far, per key and series name.

    Copies collapse before the first shuffle. All later steps group by zone and hour or
    finer, so one more shuffle by zone and hour, into `parts` partitions, serves them all.
    """
    published = pivot_max(readings.filter(F.col("published_at").isNotNull()), [*keys, "published_at"], names, aliases=aliases)
    columns = [aliases.get(n, n) for n in names]
    so_far = Window.partitionBy(*keys).orderBy("published_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    maxima = published.repartition(*([parts] if parts else []), *ZONE_HOUR).select(
        *keys, F.col("published_at").alias("known_from"), *[F.max(c).over(so_far).alias(c) for c in columns]
    )
    return known_spans(maxima, keys, columns)


def settlement_versions(market: DataFrame, price_readings: DataFrame, portfolio_readings: DataFrame,
                        parts: int | None = None) -> DataFrame:
    """Hourly settlement after every publication, with the span of time in which each version was known.

    Takes the system imbalance per zone and hour, and selected readings with their catalog
    attributes. Versions of prices and volumes of one hour meet where their spans overlap.
    A publication that changes no value starts no version; readings without a publication
    time count in none. A task sorts the versions of its hours, so with many readings the
    hours are dealt to that many `parts`; by default Spark's setting holds.
    """
    prices = _known_maxima(price_readings, ZONE_HOUR, PRICE_NAMES, {}, parts).join(market, ZONE_HOUR).select(
        *ZONE_HOUR, "system_imbalance", *PRICE_NAMES, F.col("known_from").alias("_from"), F.col("known_to").alias("_to")
    )
    volumes = _known_maxima(portfolio_readings, HOURLY_KEY, PORTFOLIO_NAMES, HOURLY_RENAMES, parts)
    overlap = (F.col("_to").isNull() | (F.col("known_from") < F.col("_to"))) & (
        F.col("known_to").isNull() | (F.col("_from") < F.col("known_to"))
    )
    met = volumes.join(prices, ZONE_HOUR).filter(overlap).withColumn("known_from", F.greatest("known_from", "_from"))
    versions = price_hours(filled_inputs(met, ["known_from"]), ["known_from"])
    return known_spans(versions, HOURLY_KEY, [*HOURLY_INPUTS, *HOURLY_DERIVED])


def pivot_largest_and_latest(readings: DataFrame, keys: list[str], names: list[str],
                             aliases: dict[str, str] | None = None) -> DataFrame:
    """One row per key with the largest value of each series, and as `latest_<series>` the last published one.

    Of values published at the same time the larger is the latest. Missing values never count.
    """
    outs = {n: (aliases or {}).get(n, n) for n in names}
    used = readings.filter(F.col("name").isin(names) & F.col("value").isNotNull())
    largest = [F.max(F.when(F.col("name") == n, F.col("value"))).alias(o) for n, o in outs.items()]
    latest = [F.max(F.when(F.col("name") == n, F.struct("published_at", "value")))["value"].alias(f"latest_{o}") for n, o in outs.items()]
    return used.groupBy(*keys).agg(*largest, *latest)


def latest_reading_impact(joined: DataFrame) -> DataFrame:
    """Monthly P&L by segment on the latest readings against P&L on the largest ones.

    `joined` holds every hourly input and, but for the system imbalance, its
    `latest_` counterpart. Both are priced in one pass over the same rows.
    """
    segments = [*SEGMENTS, "portfolio"]
    latest = [f"latest_{c}" for c in HOURLY_INPUTS]
    both = joined.withColumn("latest_system_imbalance", F.col("system_imbalance"))
    largest_run = price_hours(filled_inputs(both, latest), latest).select(
        *HOURLY_KEY, *[F.col(f"latest_{c}").alias(c) for c in HOURLY_INPUTS],
        *[F.col(f"pnl_balancing_{s}").alias(f"largest_{s}") for s in segments],
    )
    kept = [f"largest_{s}" for s in segments]
    hours = with_month_end(price_hours(filled_inputs(largest_run, kept), kept))

    sums = []
    for s in segments:
        difference = F.col(f"pnl_balancing_{s}") - F.col(f"largest_{s}")
        sums.append(F.struct(
            F.lit(s).alias("segment"), F.sum(f"largest_{s}").alias("pnl_maximum"), F.sum(f"pnl_balancing_{s}").alias("pnl_latest"),
            (F.sum(difference) + F.lit(0.0)).alias("impact"), F.count(F.when(difference != 0, F.lit(1))).alias("changed_hours"),
        ))
    key = ["portfolio_id", "balance_zone", "month_end"]
    return hours.groupBy(*key).agg(F.array(*sums).alias("segments")).select(*key, F.inline("segments"))
