"""Forecasts of metered volume per portfolio segment: a learned one, and how good supplied ones were.

The learned forecast of an hour is the median of the metered volumes one to four
weeks earlier, as far as they were published before the hour's local day began. It
needs no forecast from outside, and one odd week does not move it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsettle.config import MARKET_TZ, SEGMENTS
from gridsettle.functions.pricing import balancing_cost, without_negative_zero
from gridsettle.functions.timezones import local_date, plus_hours

# Metered and forecast series of each segment.
SEGMENT_SERIES = {
    "b2b": ("spotreba_a+b+ztraty", "vspot_b2b"),
    "b2c": ("spotreba_c", "vspot_b2c"),
    "prod": ("vyroba_a+b+c", "vspot_b2b_prod"),
}
PAIR = ["portfolio_id", "balance_zone"]
WEEK_HOURS = 7 * 24
WEEKS = 4
HELD_OUT_HOURS = 4 * WEEK_HOURS
LEAD_DAYS = 10


def _segment_of(series: int) -> Column:
    """Segment of the column `name`; `series` 0 looks at meters, 1 at forecasts."""
    pairs = [F.lit(x) for segment, names in SEGMENT_SERIES.items() for x in (names[series], segment)]
    return F.create_map(*pairs)[F.col("name")]


def held_out(hours: DataFrame) -> DataFrame:
    """The last four weeks of rows of each pair, or the last half of a history under eight weeks."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*PAIR))
    place = F.row_number().over(Window.partitionBy(*PAIR).orderBy(F.desc("delivery_start")))
    tested = F.when(F.col("_n") >= 2 * HELD_OUT_HOURS, HELD_OUT_HOURS).otherwise(F.floor(F.col("_n") / 2))
    return hours.withColumns({"_n": n, "_place": place}).filter(F.col("_place") <= tested).drop("_n", "_place")


def learned_volumes(hours: DataFrame, readings: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Add `learned`, the forecast volume, to `hours` (portfolio_id, balance_zone, segment, delivery_start).

    `readings` are usable readings with portfolio_id, balance_zone, name and
    published_at. Each is sent to the hours it may speak for, so one aggregation
    finds all forecasts. Without a reading of the four weeks, the mean of everything
    published before the day stands in; without any, `learned` is null. `hours` has
    one row per key.
    """
    key = [*PAIR, "segment"]
    meters = readings.select(*PAIR, _segment_of(0).alias("segment"), "delivery_start", "value",
                             local_date("published_at", tz).alias("published")).filter(F.col("segment").isNotNull())

    def use(weeks: int) -> Column:
        hour = plus_hours("delivery_start", weeks * WEEK_HOURS) if weeks else F.lit(None).cast("timestamp")
        day = local_date(hour, tz) if weeks else F.date_add("published", 1)
        return F.struct(F.lit(weeks).alias("weeks"), hour.alias("delivery_start"), day.alias("day"))

    sent = meters.select(*key, "value", "published", F.explode(F.array(*map(use, range(WEEKS + 1)))).alias("use"))
    sent = sent.filter(F.col("use.day") > F.col("published")).select(*key, "use.*", "value")
    asked = hours.select(*key, "delivery_start", local_date("delivery_start", tz).alias("day"),
                         F.struct(*hours.columns).alias("row"))
    hourly = sent.unionByName(asked, allowMissingColumns=True).groupBy(*key, "day", "delivery_start").agg(
        F.first("row", ignorenulls=True).alias("row"),
        F.array(*[F.max(F.when(F.col("weeks") == w, F.col("value"))) for w in range(1, WEEKS + 1)]).alias("weekly"),
        F.sum(F.when(F.col("weeks") == 0, F.col("value"))).alias("total"),
        F.count(F.when(F.col("weeks") == 0, F.lit(1))).alias("n"),
    )
    so_far = Window.partitionBy(*key).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.array_sort(F.array_compact("weekly"))
    middle = (F.get(known, F.floor((F.size(known) - 1) / 2).cast("int"))
              + F.get(known, F.floor(F.size(known) / 2).cast("int"))) / 2
    mean = F.try_divide(F.sum("total").over(so_far), F.sum("n").over(so_far))
    return hourly.withColumn("learned", F.coalesce(middle, mean)).filter(F.col("row").isNotNull()).select(
        "row.*", "learned")


def metering_forecast(readings: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Learned forecast of each held-out hour per pair and segment, next to the metered and the supplied volume."""
    def hourly(name: str) -> Column:
        return F.max(F.when(F.col("name") == name, F.col("value")))

    volumes = [F.struct(F.lit(s).alias("segment"), hourly(meter).alias("metered"), hourly(supplied).alias("vspot"))
               for s, (meter, supplied) in SEGMENT_SERIES.items()]
    hours = held_out(readings.groupBy(*PAIR, "delivery_start").agg(F.array(*volumes).alias("volumes")))
    hours = hours.select(*PAIR, "delivery_start", F.inline("volumes"))
    return learned_volumes(hours, readings, tz).select(
        *PAIR, "segment", "delivery_start", F.col("learned").alias("forecast"), "metered", "vspot")


def settlement_impact(hourly: DataFrame, readings: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Balancing P&L and error per pair and segment with the learned instead of the supplied forecast.

    Settles the held-out rows of `hourly` again. Where nothing was learned yet the
    supplied forecast stays. Segment `all` adds up the three.
    """
    prices = ["system_imbalance", "imbalance", "counter_imbalance"]
    segments = [F.struct(F.lit(s).alias("segment"), F.col(f"vspot_{s}").alias("supplied"),
                         F.col(f"metering_{s}").alias("metered"), F.col(f"deviation_{s}").alias("deviation"),
                         F.col(f"pnl_balancing_{s}").alias("pnl")) for s in SEGMENTS]
    hours = held_out(hourly).select(*PAIR, "delivery_start", *prices, F.inline(F.array(*segments)))
    deviation = F.coalesce("learned", "supplied") - F.col("metered")
    settled = learned_volumes(hours, readings, tz).withColumn("new_deviation", deviation)
    sums = settled.groupBy(*PAIR, "segment").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("pnl").alias("pnl_supplied"),
        F.sum(balancing_cost("new_deviation", *prices)).alias("pnl_learned"),
        F.sum(F.abs("deviation")).alias("error_supplied"),
        F.sum(F.abs("new_deviation")).alias("error_learned"),
    )
    totals = ["pnl_supplied", "pnl_learned", "error_supplied", "error_learned"]
    each = sums.withColumn("segment", F.explode(F.array("segment", F.lit("all"))))
    result = each.groupBy(*PAIR, "segment").agg(F.max("hours").alias("hours"), *[F.sum(c).alias(c) for c in totals])
    impact = without_negative_zero(F.col("pnl_learned") - F.col("pnl_supplied"))
    return result.select(*PAIR, "segment", "hours", "pnl_supplied", "pnl_learned", impact.alias("impact"),
                         "error_supplied", "error_learned")


def lead_accuracy(readings: DataFrame) -> DataFrame:
    """Error of the forecast known 0 to 9 days before delivery, per pair and segment.

    `readings` are usable readings with portfolio_id, balance_zone, name and
    published_at. The latest forecast published by each lead time is a maximum, so all
    vintages of an hour collapse before the shuffle.
    """
    segment = F.coalesce(_segment_of(0), _segment_of(1))
    rows = readings.select(*PAIR, segment.alias("segment"), "delivery_start", "published_at", "value",
                           _segment_of(1).isNotNull().alias("supplied")).filter(F.col("segment").isNotNull())

    def known(days: int) -> Column:
        in_time = F.col("supplied") & (F.col("published_at") <= plus_hours("delivery_start", -24 * days))
        latest = F.max(F.when(in_time, F.struct("published_at", "value")))
        return F.struct(F.lit(days).alias("lead_days"), latest["value"].alias("forecast"))

    hours = rows.groupBy(*PAIR, "segment", "delivery_start").agg(
        F.max(F.when(~F.col("supplied"), F.col("value"))).alias("metered"),
        F.array(*map(known, range(LEAD_DAYS))).alias("known"),
    )
    error = F.col("forecast") - F.col("metered")
    return hours.filter(F.col("metered").isNotNull()).select(*PAIR, "segment", "metered", F.inline("known")).groupBy(
        *PAIR, "segment", "lead_days"
    ).agg(
        F.count(F.lit(1)).alias("metered_hours"),
        F.count("forecast").alias("forecast_hours"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
    )
