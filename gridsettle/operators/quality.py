"""Data-quality reports over typed readings and catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsettle.config import MARKET_TZ, PORTFOLIO_NAMES
from gridsettle.functions.timezones import hours_between, hours_of_local_month, local_month_end
from gridsettle.operators.reports import fill_months

SERIES_HOUR = ["family", "id", "delivery_start"]


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Series-hour pairs with two or more usable readings, and how far they disagree."""
    return readings.groupBy(*SERIES_HOUR).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    ).filter(F.col("readings") >= 2)


def orphan_readings(readings: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Readings whose id has no row in its own family's catalog, summarised per id.

    `catalogs` holds (family, id) of both catalogs; the anti join keeps only
    readings without a match.
    """
    orphans = readings.join(catalogs.select("family", "id"), ["family", "id"], "left_anti")
    return orphans.groupBy("family", "id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("delivery_start").alias("first_start"),
        F.max("delivery_start").alias("last_start"),
    )


def series_completeness(readings: DataFrame, catalog: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Share of local hours with a usable reading per series and month, empty months included.

    Distinct instants are counted in two map-side combined aggregations: per
    (id, instant), then per (id, month).
    """
    per_hour = readings.groupBy("id", "delivery_start").agg(F.lit(1).alias("_one"))
    per_month = per_hour.withColumn("month_end", local_month_end("delivery_start", tz)).groupBy(
        "id", "month_end"
    ).agg(F.count(F.lit(1)).alias("hours_present"))
    filled = fill_months(per_month, ["id"], ["hours_present"])
    series = catalog.select("id", F.col("portfolio_id").cast("bigint").alias("portfolio_id"), "name", "type")
    joined = filled.join(series, "id", "inner")
    hours = hours_of_local_month("month_end", tz)
    return joined.select(
        "id", "portfolio_id", "name", "type", "month_end", "hours_present", hours.alias("hours_in_month"),
        (F.col("hours_present") / hours).alias("coverage"),
    )


def late_readings(readings: DataFrame, tz: str = MARKET_TZ, late_hours: float = 720.0) -> DataFrame:
    """Publication delay per family, series type and local delivery month."""
    delay = hours_between("delivery_start", "published_at")
    rows = readings.select("family", "type", local_month_end("delivery_start", tz).alias("month_end"),
                           delay.alias("delay"))
    return rows.groupBy("family", "type", "month_end").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"),
        F.count(F.when(F.col("delay") > late_hours, F.lit(1))).alias("over_30_days"),
        F.count(F.when(F.col("delay") < 0, F.lit(1))).alias("early"),
    )


def required_series(readings: DataFrame, pairs: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Portfolio-zone pairs that lack readings of one or more required series names.

    `readings` are usable readings with portfolio_id, balance_zone and name;
    `pairs` lists every (portfolio_id, balance_zone) to check. The set of
    present names per pair holds at most len(names) entries.
    """
    names = names or PORTFOLIO_NAMES
    present = readings.filter(F.col("name").isin(names)).groupBy("portfolio_id", "balance_zone", "name").agg(
        F.lit(1).alias("_one")
    ).groupBy("portfolio_id", "balance_zone").agg(F.collect_set("name").alias("_present"))
    checked = pairs.join(present, ["portfolio_id", "balance_zone"], "left").select(
        "portfolio_id", "balance_zone", F.coalesce("_present", F.array().cast("array<string>")).alias("_present")
    )
    missing = F.array_sort(F.array_except(F.array(*[F.lit(n) for n in names]), F.col("_present")))
    return checked.select(
        "portfolio_id", "balance_zone", missing.alias("missing"), F.size("_present").cast("int").alias("present")
    ).filter(F.size("missing") > 0)


def portfolio_activity(readings: DataFrame) -> DataFrame:
    """First and last hour, hours covered, series count and metered energy per portfolio and zone.

    One scan: each reading is keyed twice, once by its hour and once by its
    series, and a first aggregation per key collapses them map-side (hourly
    maxima of the two meters for hour keys). A second aggregation per pair then
    reads both kinds of rows at once, so no branch of the plan re-reads the input.
    """
    pair = ["portfolio_id", "balance_zone"]
    keys = F.explode(F.array(
        F.struct(F.lit("hour").alias("kind"), F.col("delivery_start").alias("ts"),
                 F.lit(None).cast("string").alias("sid")),
        F.struct(F.lit("series").alias("kind"), F.lit(None).cast("timestamp").alias("ts"), F.col("id").alias("sid")),
    ))
    keyed = readings.select(*pair, "name", "value", keys.alias("k")).select(*pair, "name", "value", "k.*")
    per_key = keyed.groupBy(*pair, "kind", "ts", "sid").agg(
        F.max(F.when(F.col("name") == "spotreba_a+b+ztraty", F.col("value"))).alias("_b2b"),
        F.max(F.when(F.col("name") == "spotreba_c", F.col("value"))).alias("_b2c"),
    )
    hour = F.col("kind") == "hour"
    metered = F.coalesce("_b2b", F.lit(0.0)) + F.coalesce("_b2c", F.lit(0.0))
    return per_key.groupBy(*pair).agg(
        F.min(F.when(hour, F.col("ts"))).alias("first_start"),
        F.max(F.when(hour, F.col("ts"))).alias("last_start"),
        F.count(F.when(hour, F.lit(1))).alias("hours"),
        F.count(F.when(~hour, F.lit(1))).alias("series"),
        F.sum(F.when(hour, metered)).alias("metered_mwh"),
    )


def active_series(readings: DataFrame, rsd: float = 0.01, tz: str = MARKET_TZ) -> DataFrame:
    """Approximate distinct series and portfolios per zone and local month, with exact row counts.

    HyperLogLog++ sketches merge map-side, so no group is ever gathered whole.
    """
    return readings.withColumn("month_end", local_month_end("delivery_start", tz)).groupBy(
        "balance_zone", "month_end"
    ).agg(
        F.approx_count_distinct("id", rsd).alias("series"),
        F.approx_count_distinct("portfolio_id", rsd).alias("portfolios"),
        F.count(F.lit(1)).alias("readings"),
    )


def price_spread(hourly_prices: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Monthly price statistics per zone from hourly imbalance and counter prices."""
    imb, cnt = F.col("imbalance"), F.col("counter_imbalance")
    both = imb.isNotNull() & cnt.isNotNull()
    return hourly_prices.withColumn("month_end", local_month_end("delivery_start", tz)).groupBy(
        "balance_zone", "month_end"
    ).agg(
        F.avg(imb).alias("avg_imbalance"),
        F.avg(cnt).alias("avg_counter"),
        F.count(F.when(both, F.lit(1))).alias("both_hours"),
        F.avg(F.when(both, imb - cnt)).alias("avg_spread"),
        F.count(F.when(imb < 0, F.lit(1))).alias("negative_hours"),
    )


def price_revision_drift(revision_readings: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Distance of price revisions V0 and V1 from V2 per zone, series base and local month.

    `revision_readings` holds usable readings with balance_zone, base, revision.
    """
    key = ["balance_zone", "base", "delivery_start"]
    hourly = revision_readings.groupBy(*key).agg(
        *[F.max(F.when(F.col("revision") == r, F.col("value"))).alias(r) for r in ["V0", "V1", "V2"]]
    ).withColumn("month_end", local_month_end("delivery_start", tz))
    stacked = hourly.select(
        "balance_zone", "base", "month_end", "V2",
        F.explode(F.array(
            F.struct(F.lit("V0").alias("revision"), F.col("V0").alias("value")),
            F.struct(F.lit("V1").alias("revision"), F.col("V1").alias("value")),
        )).alias("r"),
    ).select("balance_zone", "base", "month_end", "V2", "r.revision", "r.value")
    diff = F.abs(F.col("value") - F.col("V2"))
    return stacked.filter(F.col("value").isNotNull() & F.col("V2").isNotNull()).groupBy(
        "balance_zone", "base", "revision", "month_end"
    ).agg(F.count(F.lit(1)).alias("hours"), F.avg(diff).alias("mean_abs_diff"), F.max(diff).alias("max_abs_diff"))
