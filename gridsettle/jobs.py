"""Entry points: each job reads the raw tables from a folder and returns its result.

Every function takes a SparkSession and the folder that holds the Parquet
tables (`imbalance_extracts`, `price_catalog`, `price_readings`,
`portfolio_catalog`, `portfolio_readings`), plus optional parameters with the
standard defaults, and returns a DataFrame. Settlement first runs a job that checks
whether every needed series has readings, and `pnl_revision_impact` stores the stamped
revisions; the rest is lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle import duckdb_sql
from gridsettle.config import (
    DEFAULT_AS_OF,
    DEFAULT_CHART_TO,
    DEFAULT_CHART_WIDTH,
    DEFAULT_DT_FROM,
    DEFAULT_DT_TO,
    DEFAULT_KNOWN_AT,
    DEFAULT_PRICE_MAX_AGE,
    HOURLY_KEY,
    HOURLY_RENAMES,
    PORTFOLIO_NAMES,
    PRICE_NAMES,
)
from gridsettle.operators import forecast, reports, republished
from gridsettle.operators.line_repair import repair_lines
from gridsettle.operators.revisions import current_revision
from gridsettle.operators.settlement import align_families as align_inputs
from gridsettle.operators.settlement import carry_prices, price_hours
from gridsettle.operators.timeline import retention_window, slice_time_range
from gridsettle.plans.readings import resolved_usable
from gridsettle.plans.settlement import (
    SettlementParams,
    aligned_hours,
    day_ahead_prices,
    market_hours,
    portfolio_readings,
    price_readings,
    require_series,
    settlement_parts,
    zone_count,
)
from gridsettle.plans.settlement import hourly_settlement as settle
from gridsettle.session import broadcast_if_bounded, new_run_dir
from gridsettle.sources.extracts import scan_revision_extracts
from gridsettle.sources.tables import SettlementTables

# Readings whose versions one task of the settlement history sorts, about 200 MB of its memory.
READINGS_PER_TASK = 250_000


def _settled(spark: SparkSession, source: str, params: SettlementParams | None = None) -> DataFrame:
    return settle(SettlementTables.load(spark, source), params)


def hourly_settlement(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly deviation and balancing P&L per portfolio and zone."""
    return _settled(spark, source, SettlementParams(as_of=as_of))


def align_families(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The aligned hourly inputs of settlement, before pricing."""
    return aligned_hours(SettlementTables.load(spark, source), SettlementParams(as_of=as_of))


def settlement_as_known_at(spark: SparkSession, source: str, known_at: str = DEFAULT_KNOWN_AT,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly settlement from the price and portfolio readings published up to `known_at`.

    A series not yet published at the cutoff is merely missing from its hours. One
    without any reading in the window, whenever published, is an error as usual.
    """
    return _settled(spark, source, SettlementParams(as_of=as_of, known_at=known_at))


def settlement_history(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly settlement after every publication at once, with the span in which each version was the known one.

    The versions known at a cutoff are what `settlement_as_known_at` gives for it.
    """
    tables, params = SettlementTables.load(spark, source), SettlementParams(as_of=as_of)
    require_series(tables, params)
    parts = tables.portfolio_readings.count() // READINGS_PER_TASK
    return republished.settlement_versions(
        market_hours(tables, params), price_readings(tables, params), portfolio_readings(tables, params),
        parts if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else None,
    )


# DuckDB statement of point-in-time settlement with the default cutoff, 2024-03-31 12:00 UTC.
SETTLEMENT_AS_KNOWN_AT_SQL = duckdb_sql.with_tables(duckdb_sql.statement("hourly_settlement"), {
    "price_readings": "SELECT * FROM price_readings WHERE published_at <= TIMESTAMPTZ '2024-03-31 12:00:00+00:00'",
    "portfolio_readings": "SELECT * FROM portfolio_readings WHERE published_at <= TIMESTAMPTZ '2024-03-31 12:00:00+00:00'",
})


def monthly_pnl(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Balancing P&L per portfolio, zone and local month, empty months as 0."""
    return reports.monthly_pnl(hourly_settlement(spark, source, as_of))


def zone_monthly_pnl(spark: SparkSession, source: str) -> DataFrame:
    """Balancing P&L per zone and local month over all portfolios."""
    return reports.zone_monthly_pnl(_settled(spark, source))


def monthly_chart_data(spark: SparkSession, source: str, column: str = "pnl_balancing_portfolio",
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One monthly P&L column as chart rows."""
    return reports.monthly_chart_data(monthly_pnl(spark, source, as_of), column)


def daily_pnl(spark: SparkSession, source: str) -> DataFrame:
    """Balancing P&L per portfolio, zone and local day."""
    return reports.daily_pnl(_settled(spark, source))


def cumulative_pnl(spark: SparkSession, source: str) -> DataFrame:
    """Running total of monthly portfolio P&L per portfolio and zone."""
    return reports.cumulative_pnl(reports.monthly_pnl(_settled(spark, source)))


def netting_benefit(spark: SparkSession, source: str) -> DataFrame:
    """Portfolio-level P&L against the sum of segment P&Ls, per month."""
    return reports.netting_benefit(reports.monthly_pnl(_settled(spark, source)))


def top_loss_portfolios(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The pairs with the largest balancing loss in each month."""
    return reports.top_loss_portfolios(reports.monthly_pnl(_settled(spark, source)), k)


def extreme_deviation_hours(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The hours of largest absolute net deviation per portfolio and zone."""
    return reports.extreme_deviation_hours(_settled(spark, source), k)


def hourly_pnl_profile(spark: SparkSession, source: str) -> DataFrame:
    """Mean portfolio P&L by local hour of day."""
    return reports.hourly_pnl_profile(_settled(spark, source))


def imbalance_unit_cost(spark: SparkSession, source: str) -> DataFrame:
    """Portfolio P&L per MWh of deviation volume, per month."""
    return reports.imbalance_unit_cost(_settled(spark, source))


def counter_price_share(spark: SparkSession, source: str) -> DataFrame:
    """Share of deviation volume settled at the counter price, per month."""
    return reports.counter_price_share(_settled(spark, source))


def forecast_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Forecast error per segment and month."""
    return reports.forecast_accuracy(_settled(spark, source))


def pnl_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Portfolio P&L with zone, month and grand subtotals."""
    return reports.pnl_rollup(_settled(spark, source))


def pnl_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate percentiles of hourly portfolio P&L per month."""
    return reports.pnl_quantiles(_settled(spark, source))


def slice_hours(spark: SparkSession, source: str, dt_from: str = DEFAULT_DT_FROM,
                dt_to: str = DEFAULT_DT_TO) -> DataFrame:
    """Hourly settlement rows within an inclusive range of instants."""
    return slice_time_range(_settled(spark, source), dt_from, dt_to)


def hourly_panel_data(spark: SparkSession, source: str, dt_from: str = DEFAULT_DT_FROM, dt_to: str = DEFAULT_DT_TO,
                      panels: list[str] | None = None) -> DataFrame:
    """Chart rows of the chosen panels over an inclusive range of instants."""
    return reports.hourly_panel_data(slice_time_range(_settled(spark, source), dt_from, dt_to), panels)


def panel_chart_points(spark: SparkSession, source: str, dt_from: str = DEFAULT_DT_FROM, dt_to: str = DEFAULT_CHART_TO,
                       width: int = DEFAULT_CHART_WIDTH) -> DataFrame:
    """The few points per pixel column that draw every chart series over a long range."""
    return reports.panel_chart_points(_settled(spark, source), dt_from, dt_to, width)


def settlement_carried_prices(spark: SparkSession, source: str, max_age: int = DEFAULT_PRICE_MAX_AGE) -> DataFrame:
    """Hourly settlement in which a missing price is carried forward for up to `max_age` hours."""
    params = SettlementParams()
    parts = settlement_parts(SettlementTables.load(spark, source), params)
    prices = retention_window(carry_prices(retention_window(parts.prices, params.as_of), max_age), params.as_of)
    hourly = price_hours(align_inputs(parts.market, prices, parts.portfolio, parts.zone_hours_bound))
    zone_hour, origins = ["balance_zone", "delivery_start"], ["imbalance_from", "counter_imbalance_from"]
    origin = broadcast_if_bounded(prices.select(*zone_hour, *origins), parts.zone_hours_bound)
    key = ["portfolio_id", *zone_hour]
    return hourly.join(origin, zone_hour).select(*key, *origins, *[c for c in hourly.columns if c not in key])


def missing_family_hours(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Portfolio hours that settlement drops for lack of a system imbalance or any price, per month."""
    parts = settlement_parts(SettlementTables.load(spark, source), SettlementParams(as_of=as_of))
    key = ["balance_zone", "delivery_start"]
    market = parts.market.select(*key, F.lit(True).alias("_market"))
    prices = parts.prices.select(*key, F.lit(True).alias("_price"))
    hours = retention_window(parts.portfolio.filter(F.col("delivery_start").isNotNull()), as_of)
    candidates = hours.select("portfolio_id", *key).join(market, key, "left").join(prices, key, "left")
    no_market, no_price = F.col("_market").isNull(), F.col("_price").isNull()
    return reports.with_month_end(candidates).groupBy("portfolio_id", "balance_zone", "month_end").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(no_market, F.lit(1))).alias("no_market"),
        F.count(F.when(no_price, F.lit(1))).alias("no_price"),
        F.count(F.when(~no_market & ~no_price, F.lit(1))).alias("settled"),
    )


def pnl_revision_impact(spark: SparkSession, source: str) -> DataFrame:
    """Monthly portfolio P&L settled on current system imbalance against the first revision V0.

    The revisions are stamped once and stored; settlement and V0 both read that table.
    """
    from gridsettle.plans.market import revision_matrix

    tables, params = SettlementTables.load(spark, source), SettlementParams()
    path = new_run_dir(spark, "revision-matrix")
    revision_matrix(spark, source).write.parquet(path)
    matrix = retention_window(spark.read.parquet(path), params.as_of, tz=params.tz)
    zone_hour = ["balance_zone", "delivery_start"]
    current = matrix.filter(F.col("current").isNotNull()).select(*zone_hour, F.col("current").alias("system_imbalance"))
    # Only zones with prices settle, which bounds the rows of V0 by zones times hours.
    v0 = matrix.join(tables.price_catalog, "balance_zone", "left_semi").select(*zone_hour, F.col("value_v0").alias("_v0"))
    v0 = broadcast_if_bounded(v0, zone_count(tables) * params.window_hours())
    joined = settle(tables, params, current).join(v0, zone_hour, "left").withColumn("_v0", F.coalesce("_v0", F.lit(0.0)))
    repriced = joined.withColumn("_pnl_v0", reports.repriced_portfolio_pnl(joined, "_v0"))
    sums = reports.with_month_end(repriced).groupBy("portfolio_id", "balance_zone", "month_end").agg(
        F.sum("pnl_balancing_portfolio").alias("pnl_current"),
        F.sum("_pnl_v0").alias("pnl_v0"),
        F.count(F.when(F.col("pnl_balancing_portfolio") != F.col("_pnl_v0"), F.lit(1))).alias("changed_hours"),
    )
    return sums.select("portfolio_id", "balance_zone", "month_end", "pnl_current", "pnl_v0",
                       (F.col("pnl_current") - F.col("pnl_v0") + F.lit(0.0)).alias("impact"), "changed_hours")


def latest_reading_impact(spark: SparkSession, source: str) -> DataFrame:
    """Monthly P&L by segment if republished readings resolve to their latest value instead of their maximum."""
    tables, params = SettlementTables.load(spark, source), SettlementParams()
    require_series(tables, params)
    zone_hour = ["balance_zone", "delivery_start"]
    prices = republished.pivot_largest_and_latest(price_readings(tables, params), zone_hour, PRICE_NAMES)
    zone_hours = broadcast_if_bounded(market_hours(tables, params).join(prices, zone_hour), zone_count(tables) * params.window_hours())
    volumes = republished.pivot_largest_and_latest(portfolio_readings(tables, params), HOURLY_KEY, PORTFOLIO_NAMES, HOURLY_RENAMES)
    return republished.latest_reading_impact(volumes.join(zone_hours, zone_hour))


def extract_repair_impact(spark: SparkSession, source: str) -> DataFrame:
    """Monthly portfolio P&L as it stands against P&L on system imbalance from repaired revision files.

    The two system imbalances are stored side by side, and the readings are settled once.
    """
    tables, params = SettlementTables.load(spark, source), SettlementParams()
    zone_hour = ["balance_zone", "delivery_start"]
    repaired = repair_lines(scan_revision_extracts(tables.extracts), params.tz).filter(F.col("status") == "kept")
    after = retention_window(current_revision(repaired, list(params.revisions)), params.as_of, tz=params.tz)
    sides = [side.withColumnRenamed("system_imbalance", name) for side, name in ((market_hours(tables, params), "_before"), (after, "_after"))]
    path = new_run_dir(spark, "repaired-market")
    sides[0].join(sides[1], zone_hour, "full").write.parquet(path)
    both = spark.read.parquet(path)
    either = both.select(*zone_hour, F.coalesce("_before", "_after").alias("system_imbalance"))
    priced_zones = both.join(tables.price_catalog, "balance_zone", "left_semi")
    priced_zones = broadcast_if_bounded(priced_zones, zone_count(tables) * params.window_hours())
    hours = settle(tables, params, either).join(priced_zones, zone_hour)
    pnl = {c: F.when(F.col(c).isNotNull(), reports.repriced_portfolio_pnl(hours, c)).otherwise(0.0) for c in ("_before", "_after")}
    compared = reports.with_month_end(hours.withColumns({f"{c}_pnl": p for c, p in pnl.items()}))
    difference = F.col("_after_pnl") - F.col("_before_pnl")
    changed = (difference != 0) | F.col("_before").isNull() | F.col("_after").isNull()
    return compared.groupBy("portfolio_id", "balance_zone", "month_end").agg(
        F.sum("_before_pnl").alias("pnl_before"), F.sum("_after_pnl").alias("pnl_after"),
        (F.sum(difference) + F.lit(0.0)).alias("impact"), F.count(F.when(changed, F.lit(1))).alias("changed_hours"),
    )


def deviation_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Month-on-month change of portfolio P&L per pair, split into volume and price effects."""
    return reports.deviation_attribution(reports.imbalance_unit_cost(_settled(spark, source)))


def forecast_settlement_impact(spark: SparkSession, source: str) -> DataFrame:
    """Balancing P&L over held-out weeks with the learned forecast instead of the supplied one."""
    return forecast.settlement_impact(_settled(spark, source), resolved_usable(SettlementTables.load(spark, source)))


def spot_purchase_cost(spark: SparkSession, source: str) -> DataFrame:
    """Monthly day-ahead cost of each segment's forecast volume, beside its balancing P&L."""
    prices, most_rows = day_ahead_prices(SettlementTables.load(spark, source), SettlementParams())
    return reports.spot_purchase_cost(_settled(spark, source), broadcast_if_bounded(prices, most_rows))
