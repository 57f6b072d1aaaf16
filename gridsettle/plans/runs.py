"""Settlement in successive runs, each on one revision of all inputs, with the true-up between runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.config import HOURLY_KEY, PRICE_NAMES, REVISIONS
from gridsettle.functions.parsing import decimal_comma, nan_to_null
from gridsettle.functions.pricing import balancing_cost
from gridsettle.operators.catalog import filter_catalog, join_then_parse
from gridsettle.operators.reports import PAIR, with_month_end
from gridsettle.operators.reshape import pivot_max
from gridsettle.operators.revisions import align_revisions
from gridsettle.operators.settlement import ZONE_HOUR, zone_price_hours
from gridsettle.operators.timeline import hourly_index, retention_window
from gridsettle.plans.settlement import SettlementParams, near_window, zone_count
from gridsettle.session import broadcast_if_bounded
from gridsettle.sources.extracts import scan_revision_extracts
from gridsettle.sources.tables import SettlementTables

LEGS = ["kladna_odchylka_mnozstvi", "zaporna_odchylka_mnozstvi"]


def run_pnl(run: str) -> Column:
    """Portfolio P&L of an hour in one run; null where the run lacks volumes, system imbalance or prices."""
    system = F.col(f"value_{run.lower()}")
    prices, legs = ([F.col(f"{name}_{run}") for name in names] for names in (PRICE_NAMES, LEGS))
    price, counter = (F.coalesce(p, F.lit(0.0)) for p in prices)
    positive, negative = (F.coalesce(leg, F.lit(0.0)) for leg in legs)
    settled = system.isNotNull() & F.coalesce(*prices).isNotNull() & F.coalesce(*legs).isNotNull()
    cost = balancing_cost(positive, system, price, counter) + balancing_cost(-negative, system, price, counter)
    return F.when(settled, cost)


def monthly_runs(hours: DataFrame, tz: str) -> DataFrame:
    """P&L per pair, month and run, and the true-up over hours also settled in the run before.

    `hours` has a column per run with the hour's P&L, null where it is not settled.
    """
    def totals(run: str, before: str | None) -> Column:
        change = F.col(run) - F.col(before) if before else F.lit(None).cast("double")
        matched = F.count(change) if before else F.lit(None).cast("bigint")
        true_up = F.coalesce(F.sum(change), F.lit(0.0)) if before else F.lit(None).cast("double")
        return F.struct(F.lit(run).alias("run"), F.count(run).alias("hours"), F.sum(run).alias("pnl"),
                        matched.alias("matched_hours"), true_up.alias("true_up"))

    runs = F.array(*[totals(run, before) for run, before in zip(REVISIONS, [None, *REVISIONS])])
    months = with_month_end(hours, tz).groupBy(*PAIR, "month_end").agg(runs.alias("runs"))
    return months.select(*PAIR, "month_end", F.inline("runs")).filter(F.col("hours") > 0)


def settlement_runs(spark: SparkSession, source: str) -> DataFrame:
    """Every month settled on revisions V0, V1 and V2 of all inputs, one row per run.

    All runs are columns of one hourly table, so each input is read and shuffled once.
    """
    tables, params = SettlementTables.load(spark, source), SettlementParams()
    market = align_revisions(hourly_index(scan_revision_extracts(tables.extracts), params.tz))
    price_names = [f"{name}_{run}" for name in PRICE_NAMES for run in REVISIONS]
    price_series = filter_catalog(tables.price_catalog, {"commodity": ["EE"], "name": price_names})
    prices = join_then_parse(near_window(tables.price_readings, "delivery_start", params), price_series,
                             ["name", "balance_zone"], "delivery_start", nan_to_null("value"))
    legs = filter_catalog(tables.portfolio_catalog, {"commodity": ["EE"], "name": LEGS, "type": REVISIONS}).withColumns(
        {"name": F.concat_ws("_", "name", "type"), "portfolio_id": F.col("portfolio_id").cast("bigint")})
    volumes = join_then_parse(near_window(tables.portfolio_readings, "delivery_datetime", params), legs,
                              ["name", "portfolio_id", "balance_zone"], "delivery_datetime", decimal_comma("value"))
    zone_hours = retention_window(market, params.as_of, tz=params.tz).join(
        zone_price_hours(prices, price_names), ZONE_HOUR)
    zone_hours = broadcast_if_bounded(zone_hours, max(zone_count(tables), 1) * params.window_hours())
    hours = pivot_max(volumes, HOURLY_KEY, [f"{leg}_{run}" for leg in LEGS for run in REVISIONS])
    settled = hours.join(zone_hours, ZONE_HOUR).select(*HOURLY_KEY, *[run_pnl(run).alias(run) for run in REVISIONS])
    return monthly_runs(settled, params.tz)
