"""Hourly alignment of the three families and balancing P&L."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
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
from gridsettle.functions.pricing import balancing_cost, without_negative_zero
from gridsettle.functions.timezones import plus_hours
from gridsettle.operators.reshape import pivot_max
from gridsettle.session import broadcast_if_bounded

ZONE_HOUR = ["balance_zone", "delivery_start"]


def zone_price_hours(price_readings: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Hourly price per zone and series name, repeats resolved to their maximum.

    `price_readings` holds usable readings with catalog `name` and `balance_zone`.
    One row per zone and instant with at least one non-missing price;
    `readings` counts the readings used.
    """
    names = names or PRICE_NAMES
    used = price_readings.filter(F.col("name").isin(names))
    cols = [F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names]
    hours = used.groupBy(*ZONE_HOUR).agg(*cols, F.count("value").alias("readings"))
    return hours.filter(F.col("readings") > 0)


def carry_prices(price_hours: DataFrame, max_age: int) -> DataFrame:
    """Prices per zone and hour in which a missing one is the latest of the `max_age` hours before.

    `price_hours` is what `zone_price_hours` returns. Each priced hour is lent to the
    hours after it, and each hour takes the latest loan, so no task needs the whole
    series of a zone. `<name>_from` is the hour that a price comes from.
    """
    def latest(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("_from", name)))

    lent = price_hours.withColumnRenamed("delivery_start", "_from").withColumn("_age", F.explode(F.sequence(F.lit(0), F.lit(max_age))))
    taken = lent.groupBy("balance_zone", plus_hours("_from", F.col("_age")).alias("delivery_start")).agg(
        *[latest(n).alias(f"_{n}") for n in PRICE_NAMES]
    )
    return taken.select(*ZONE_HOUR, *[F.col(f"_{n}.{n}").alias(n) for n in PRICE_NAMES],
                        *[F.col(f"_{n}._from").alias(f"{n}_from") for n in PRICE_NAMES])


def portfolio_hours(portfolio_readings: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Hourly volumes per portfolio, zone and instant, one column per series name.

    Repeats resolve to their maximum. Hot series with many vintages per hour
    collapse in the map-side partial aggregation before the shuffle.
    """
    names = names or PORTFOLIO_NAMES
    return pivot_max(portfolio_readings, HOURLY_KEY, names, aliases=HOURLY_RENAMES)


def align_families(market: DataFrame, prices: DataFrame, portfolio: DataFrame,
                   zone_hours_bound: int | None = None) -> DataFrame:
    """The eleven hourly inputs side by side, per portfolio, zone and instant.

    Inner joins first, zero fill second: an hour missing a whole family drops
    out, an hour missing single series keeps them as 0. The negative deviation
    leg is negated after its maximum is taken. `market` and `prices` are zone
    hours, at most zones times hours of the window, and are joined as one
    table onto the portfolio hours. That table grows with zones and hours, not
    with portfolios: with `zone_hours_bound`, a proven upper bound of its rows
    (zones times hours of the window), it is broadcast when the bound is within
    the limit, so the portfolio hours are joined where they were aggregated and
    never shuffled again; beyond the limit a sort-merge join is left.
    """
    zone_hours = market.join(prices.select(*ZONE_HOUR, *PRICE_NAMES), ZONE_HOUR, "inner")
    if zone_hours_bound is not None:
        zone_hours = broadcast_if_bounded(zone_hours, zone_hours_bound)
    return filled_inputs(portfolio.join(zone_hours, ZONE_HOUR, "inner"))


def filled_inputs(joined: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The hourly inputs of joined families: missing ones as 0, the negative leg negated; columns `also` stay."""
    filled = joined.na.fill(0.0, subset=HOURLY_INPUTS)
    signed = {c: F.col(c) for c in HOURLY_INPUTS}
    signed["zaporna_odchylka_mnozstvi"] = -F.col("zaporna_odchylka_mnozstvi")
    return filled.select(*HOURLY_KEY, *also, *[without_negative_zero(signed[c]).alias(c) for c in HOURLY_INPUTS])


def price_hours(aligned: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Deviation per segment, net deviation and balancing P&L for each hourly row; columns `also` stay."""
    system, price, counter = "system_imbalance", "imbalance", "counter_imbalance"
    cols = {f"deviation_{s}": without_negative_zero(F.col(f"vspot_{s}") - F.col(f"metering_{s}")) for s in SEGMENTS}
    cols["odchylka_mnozstvi"] = without_negative_zero(
        F.col("kladna_odchylka_mnozstvi") + F.col("zaporna_odchylka_mnozstvi")
    )
    for s in SEGMENTS:
        cols[f"pnl_balancing_{s}"] = balancing_cost(cols[f"deviation_{s}"], system, price, counter)
    cols["pnl_balancing_portfolio"] = without_negative_zero(
        balancing_cost("kladna_odchylka_mnozstvi", system, price, counter)
        + balancing_cost("zaporna_odchylka_mnozstvi", system, price, counter)
    )
    return aligned.select(*HOURLY_KEY, *also, *HOURLY_INPUTS, *[cols[c].alias(c) for c in HOURLY_DERIVED])
