"""Jobs over price and portfolio readings and their catalogs: scans, selections and quality reports.

Each job takes a SparkSession and the folder of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.config import DEFAULT_AS_OF, MARKET_TZ, PORTFOLIO_SELECTION, PRICE_SELECTION
from gridsettle.functions.ids import price_base_name, price_revision
from gridsettle.functions.parsing import decimal_comma, instant
from gridsettle.functions.timezones import local_wall_time, utc_offset
from gridsettle.operators import forecast, quality
from gridsettle.operators.catalog import (
    attach_catalog,
    filter_catalog,
    join_then_parse,
    resolve_series,
    selected_series,
)
from gridsettle.operators.settlement import zone_price_hours
from gridsettle.operators.timeline import retention_window
from gridsettle.sources.catalogs import scan_catalogs
from gridsettle.sources.readings import scan_portfolio_readings, scan_price_readings, scan_series_readings, usable
from gridsettle.sources.tables import SettlementTables


def _tables(spark: SparkSession, source: str) -> SettlementTables:
    return SettlementTables.load(spark, source)


def scan_series_csv(spark: SparkSession, source: str) -> DataFrame:
    """Price and portfolio readings in one typed long table; nothing dropped."""
    t = _tables(spark, source)
    return scan_series_readings(t.price_readings, t.portfolio_readings)


def scan_catalog_csv(spark: SparkSession, source: str) -> DataFrame:
    """Both catalogs as one typed series catalog."""
    t = _tables(spark, source)
    return scan_catalogs(t.price_catalog, t.portfolio_catalog)


def normalize_timestamps(spark: SparkSession, source: str, tz: str = MARKET_TZ) -> DataFrame:
    """Each distinct delivery time text of the portfolio readings as instant, local time and offset."""
    texts = _tables(spark, source).portfolio_readings.select(F.col("delivery_datetime").alias("text")).distinct()
    ts = instant("text")
    return texts.select(
        "text", ts.alias("delivery_start"), local_wall_time(ts, tz).alias("local_time"),
        F.when(ts.isNotNull(), utc_offset(ts, tz)).alias("utc_offset"),
    )


def filter_catalog_job(spark: SparkSession, source: str) -> DataFrame:
    """The price and portfolio series that settlement uses."""
    t = _tables(spark, source)
    return selected_series(t.price_catalog, t.portfolio_catalog)


def resolve_series_job(spark: SparkSession, source: str) -> DataFrame:
    """Typed readings of the selected portfolio series with their catalog attributes."""
    t = _tables(spark, source)
    return resolve_series(scan_portfolio_readings(t.portfolio_readings), t.portfolio_catalog)


def retention_window_job(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Typed readings of both families inside the retention window that ends at `as_of`."""
    return retention_window(scan_series_csv(spark, source), as_of)


def _selected_prices(t: SettlementTables) -> DataFrame:
    readings = usable(scan_price_readings(t.price_readings))
    return attach_catalog(readings, filter_catalog(t.price_catalog, PRICE_SELECTION), ["name", "balance_zone"])


def zone_price_hours_job(spark: SparkSession, source: str) -> DataFrame:
    """Hourly final prices per zone over all times, repeats resolved to their maximum."""
    return zone_price_hours(_selected_prices(_tables(spark, source)))


def duplicate_readings_report(spark: SparkSession, source: str) -> DataFrame:
    """Series-hour pairs with more than one usable reading."""
    return quality.duplicate_readings(usable(scan_series_csv(spark, source)))


def orphan_readings(spark: SparkSession, source: str) -> DataFrame:
    """Readings whose id is missing from its family's catalog, per id."""
    t = _tables(spark, source)
    catalogs = t.price_catalog.select(F.lit("price").alias("family"), "id").unionByName(
        t.portfolio_catalog.select(F.lit("portfolio").alias("family"), "id")
    )
    return quality.orphan_readings(scan_series_readings(t.price_readings, t.portfolio_readings), catalogs)


def series_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Share of local hours covered by usable readings per portfolio series and month."""
    t = _tables(spark, source)
    readings = usable(scan_portfolio_readings(t.portfolio_readings)).join(
        t.portfolio_catalog.select("id"), "id", "left_semi"
    )
    return quality.series_completeness(readings, t.portfolio_catalog)


def late_readings_report(spark: SparkSession, source: str) -> DataFrame:
    """Publication delay per family, series type and delivery month."""
    t = _tables(spark, source)
    prices = scan_price_readings(t.price_readings).join(
        t.price_catalog.select("id", F.coalesce(price_revision("name"), F.lit("final")).alias("type")), "id", "inner"
    )
    volumes = scan_portfolio_readings(t.portfolio_readings).join(t.portfolio_catalog.select("id", "type"), "id",
                                                                 "inner")
    rows = prices.unionByName(volumes).filter(F.col("delivery_start").isNotNull())
    return quality.late_readings(rows)


def required_series_check(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Portfolio-zone pairs lacking readings of a required series in the retention window."""
    t = _tables(spark, source)
    kept = filter_catalog(t.portfolio_catalog, PORTFOLIO_SELECTION).withColumn(
        "portfolio_id", F.col("portfolio_id").cast("bigint")
    )
    readings = retention_window(usable(scan_portfolio_readings(t.portfolio_readings)), as_of)
    resolved = attach_catalog(readings, kept, ["portfolio_id", "name", "balance_zone"])
    pairs = kept.select("portfolio_id", "balance_zone").distinct()
    return quality.required_series(resolved, pairs)


def resolved_usable(t: SettlementTables) -> DataFrame:
    """Usable readings of the selected portfolio series; only those series are parsed."""
    kept = filter_catalog(t.portfolio_catalog, PORTFOLIO_SELECTION).withColumn(
        "portfolio_id", F.col("portfolio_id").cast("bigint"))
    return usable(join_then_parse(t.portfolio_readings, kept, ["portfolio_id", "name", "type", "balance_zone"],
                                  "delivery_datetime", decimal_comma("value")))


def portfolio_activity(spark: SparkSession, source: str) -> DataFrame:
    """Active period, hours, series count and metered energy per portfolio and zone."""
    return quality.portfolio_activity(resolved_usable(_tables(spark, source)))


def active_series_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct active series and portfolios per zone and local month."""
    return quality.active_series(resolved_usable(_tables(spark, source)))


def price_spread_stats(spark: SparkSession, source: str) -> DataFrame:
    """Monthly statistics of final imbalance and counter prices per zone."""
    return quality.price_spread(zone_price_hours(_selected_prices(_tables(spark, source))))


def price_revision_drift(spark: SparkSession, source: str) -> DataFrame:
    """Distance of price revisions V0 and V1 from V2 per zone, base series and month."""
    t = _tables(spark, source)
    revisions = t.price_catalog.filter(
        (F.col("commodity") == "EE") & F.col("name").rlike(r"^(imbalance|counter_imbalance)_V[012]$")
    ).select("id", "balance_zone", price_base_name("name").alias("base"), price_revision("name").alias("revision"))
    readings = usable(scan_price_readings(t.price_readings)).join(revisions, "id", "inner")
    return quality.price_revision_drift(readings)


def metering_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Learned hourly metered volume per portfolio segment over each portfolio's last four weeks."""
    return forecast.metering_forecast(resolved_usable(_tables(spark, source)))


def forecast_lead_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Error of the forecast known 0 to 9 days before delivery, from all published vintages."""
    return forecast.lead_accuracy(resolved_usable(_tables(spark, source)))
