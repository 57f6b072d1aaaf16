"""Hourly settlement from the five raw tables.

The plan: stamp and resolve the system imbalance per zone and hour, take the
hourly maximum of each selected price and volume series, inner-join the three
families on the hour, fill what is missing with 0 and price the deviations.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsettle.config import (
    DEFAULT_AS_OF,
    MARKET_TZ,
    PORTFOLIO_NAMES,
    PORTFOLIO_SELECTION,
    PRICE_NAMES,
    PRICE_SELECTION,
    REVISIONS,
)
from gridsettle.functions.parsing import decimal_comma, instant_text_range, nan_to_null
from gridsettle.functions.timezones import instant_literal, parse_instant_param, retention_start
from gridsettle.operators.catalog import filter_catalog, join_then_parse
from gridsettle.operators.revisions import current_revision
from gridsettle.operators.settlement import align_families, portfolio_hours, price_hours, zone_price_hours
from gridsettle.operators.timeline import hourly_index, retention_window
from gridsettle.sources.extracts import scan_revision_extracts
from gridsettle.sources.readings import usable
from gridsettle.sources.tables import SettlementTables


class MissingSeriesError(ValueError):
    """A series that settlement needs has no reading in the retention window."""


@dataclass(frozen=True)
class SettlementParams:
    """Parameters of hourly settlement; defaults give the standard run."""

    as_of: str = DEFAULT_AS_OF
    known_at: str | None = None
    tz: str = MARKET_TZ
    revisions: tuple[str, ...] = tuple(REVISIONS)
    price_rules: dict = field(default_factory=lambda: dict(PRICE_SELECTION))
    portfolio_rules: dict = field(default_factory=lambda: dict(PORTFOLIO_SELECTION))
    check_series: bool = True

    def window_hours(self) -> int:
        """Number of hours in the retention window, an upper bound of hours per zone."""
        lo = retention_start(self.as_of, self.tz)
        hi = parse_instant_param(self.as_of)
        return int((hi - lo).total_seconds() // 3600) + 1


def market_hours(tables: SettlementTables, params: SettlementParams, window: bool = True) -> DataFrame:
    """Current system imbalance per zone and hour, positional stamping, optionally windowed."""
    stamped = hourly_index(scan_revision_extracts(tables.extracts), params.tz)
    current = current_revision(stamped, list(params.revisions))
    return retention_window(current, params.as_of, tz=params.tz) if window else current


def _published_by(readings: DataFrame, known_at: str | None) -> DataFrame:
    if known_at is None:
        return readings
    return readings.filter(F.col("published_at") <= instant_literal(known_at))


def near_window(raw: DataFrame, time_col: str, params: SettlementParams) -> DataFrame:
    """Raw readings whose time text lies in or close to the retention window, cut before any parsing."""
    lo = retention_start(params.as_of, params.tz).isoformat(sep=" ")
    return raw.filter(instant_text_range(time_col, lo, params.as_of))


def price_readings(tables: SettlementTables, params: SettlementParams) -> DataFrame:
    """Readings of the selected price series with name and zone.

    Rows are cut by a cheap text range around the window before parsing, and only
    readings of selected series are parsed; settlement applies the exact window
    through the windowed market hours.
    """
    raw = near_window(_published_by(tables.price_readings, params.known_at), "delivery_start", params)
    kept = filter_catalog(tables.price_catalog, params.price_rules)
    return join_then_parse(raw, kept, ["name", "balance_zone"], "delivery_start", nan_to_null("value"))


def portfolio_readings(tables: SettlementTables, params: SettlementParams) -> DataFrame:
    """Readings of the selected portfolio series with catalog attributes, cut and parsed as prices are."""
    raw = near_window(_published_by(tables.portfolio_readings, params.known_at), "delivery_datetime", params)
    kept = filter_catalog(tables.portfolio_catalog, params.portfolio_rules).withColumn(
        "portfolio_id", F.col("portfolio_id").cast("bigint")
    )
    columns = ["portfolio_id", "name", "type", "balance_zone"]
    return join_then_parse(raw, kept, columns, "delivery_datetime", decimal_comma("value"))


def require_series(tables: SettlementTables, params: SettlementParams) -> None:
    """Fail unless every selected series name has a usable reading in the window, whenever published.

    One reading proves a series, so first only those of one hour a month are parsed. Only
    if a name is missing among them, all readings of the selected series are.
    """
    needed = {n for n in PRICE_NAMES if n in params.price_rules.get("name", PRICE_NAMES)}
    needed |= {n for n in PORTFOLIO_NAMES if n in params.portfolio_rules.get("name", PORTFOLIO_NAMES)}
    whenever = replace(params, known_at=None)

    def named(narrowed: SettlementTables) -> set[str]:
        families = [price_readings(narrowed, whenever), portfolio_readings(narrowed, whenever)]
        found = [retention_window(usable(r), params.as_of, tz=params.tz).select("name").distinct() for r in families]
        return {row["name"] for row in found[0].unionByName(found[1]).collect()}

    some = {"price_readings": "delivery_start", "portfolio_readings": "delivery_datetime"}
    one_hour = {t: getattr(tables, t).filter(F.substring(c, 9, 5) == "15 12") for t, c in some.items()}
    if needed - named(tables.replace(**one_hour)) and (missing := sorted(needed - named(tables))):
        raise MissingSeriesError(f"no price or portfolio readings in the retention window for {missing}")


def zone_count(tables: SettlementTables) -> int:
    """How many balance zones have prices, from the small price catalog."""
    return tables.price_catalog.select("balance_zone").distinct().count()


def day_ahead_prices(tables: SettlementTables, params: SettlementParams) -> tuple[DataFrame, int]:
    """Day-ahead price per zone and hour near the window, and a bound of its rows within the window."""
    chosen = replace(params, price_rules={"commodity": ["EE"], "name": ["day_ahead"]})
    prices = zone_price_hours(price_readings(tables, chosen), ["day_ahead"])
    return retention_window(prices, params.as_of, tz=params.tz), max(zone_count(tables), 1) * params.window_hours()


@dataclass(frozen=True)
class SettlementParts:
    """The per-family hourly tables that settlement aligns."""

    market: DataFrame
    prices: DataFrame
    portfolio: DataFrame
    zone_hours_bound: int


def settlement_parts(tables: SettlementTables, params: SettlementParams,
                     market: DataFrame | None = None) -> SettlementParts:
    """Hourly market, price and portfolio tables for `params`.

    Only the market hours are cut to the exact retention window; price and
    volume readings are cut by a text range around it before the shuffle, and
    their hours outside the window fall away in the inner join with the market.
    That way the parse of each time text is evaluated once per row instead of
    once per filter conjunct.

    `market` may hold a stored current system imbalance (balance_zone,
    delivery_start, system_imbalance); by default it is derived from the extracts.
    """
    if params.check_series:
        require_series(tables, params)
    windowed_market = market_hours(tables, params) if market is None else retention_window(market, params.as_of,
                                                                                           tz=params.tz)
    return SettlementParts(
        market=windowed_market,
        prices=zone_price_hours(price_readings(tables, params)),
        portfolio=portfolio_hours(portfolio_readings(tables, params)),
        zone_hours_bound=max(zone_count(tables), 1) * params.window_hours(),
    )


def aligned_hours(tables: SettlementTables, params: SettlementParams | None = None,
                  market: DataFrame | None = None) -> DataFrame:
    """The hourly input table of settlement, before pricing."""
    parts = settlement_parts(tables, params or SettlementParams(), market)
    return align_families(parts.market, parts.prices, parts.portfolio, parts.zone_hours_bound)


def hourly_settlement(tables: SettlementTables, params: SettlementParams | None = None,
                      market: DataFrame | None = None) -> DataFrame:
    """Hourly deviation and balancing P&L per portfolio, zone and hour."""
    return price_hours(aligned_hours(tables, params, market))
