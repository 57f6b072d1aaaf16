"""Calendar reports over the hourly settlement table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsettle.config import MARKET_TZ, PANEL_COLUMNS, PANEL_UNITS, PNL_COLUMNS, SEGMENTS
from gridsettle.functions.pricing import at_counter_price, balancing_cost, without_negative_zero
from gridsettle.functions.timezones import local_date, local_hour, local_month_end, parse_instant_param
from gridsettle.operators.timeline import slice_time_range

PAIR = ["portfolio_id", "balance_zone"]


def with_month_end(hourly: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Add `month_end`, the last day of the local calendar month of `delivery_start`."""
    return hourly.withColumn("month_end", local_month_end("delivery_start", tz))


def fill_months(sums: DataFrame, keys: list[str], zero_cols: list[str]) -> DataFrame:
    """Monthly rows with the empty months between each group's first and last month added as 0.

    One pass: each row looks back to the group's previous month and emits the
    months in between with zeros, then itself. The window holds one group's
    months, so no task sees more than a few dozen rows per group, and the
    input is read once rather than once for bounds and once for a join.
    """
    by_month = Window.partitionBy(*keys).orderBy("month_end")
    with_prev = sums.withColumn("_prev", F.lag("month_end").over(by_month))
    prev = F.col("_prev")
    first = F.when(prev.isNull(), F.trunc("month_end", "month")).otherwise(F.add_months(F.trunc(prev, "month"), 1))
    months = F.sequence(first, F.trunc("month_end", "month"), F.expr("INTERVAL 1 MONTH"))
    exploded = with_prev.select(*keys, "month_end", *zero_cols, F.explode(months).alias("_m"))
    own = F.last_day("_m") == F.col("month_end")
    return exploded.select(
        *keys, F.last_day("_m").alias("month_end"),
        *[F.when(own, F.col(c)).otherwise(F.lit(0).cast(sums.schema[c].dataType)).alias(c) for c in zero_cols],
    )


def monthly_pnl(hourly: DataFrame, keys: list[str] | None = None, tz: str = MARKET_TZ) -> DataFrame:
    """Balancing P&L per key and local month, by segment and for the portfolio.

    Months between a key's first and last month that have no hours are 0.
    """
    keys = PAIR if keys is None else keys
    sums = with_month_end(hourly, tz).groupBy(*keys, "month_end").agg(*[F.sum(c).alias(c) for c in PNL_COLUMNS])
    return fill_months(sums, keys, PNL_COLUMNS)


def zone_monthly_pnl(hourly: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Balancing P&L per zone and local month over all portfolios, with hour counts."""
    sums = with_month_end(hourly, tz).groupBy("balance_zone", "month_end").agg(
        *[F.sum(c).alias(c) for c in PNL_COLUMNS], F.count(F.lit(1)).alias("hours")
    )
    return fill_months(sums, ["balance_zone"], [*PNL_COLUMNS, "hours"])


def monthly_chart_data(monthly: DataFrame, column: str = "pnl_balancing_portfolio") -> DataFrame:
    """One chosen P&L column of the monthly table, as (series, value) rows."""
    if column not in PNL_COLUMNS:
        raise ValueError(f"column must be one of {PNL_COLUMNS}, got {column!r}")
    return monthly.select(*PAIR, "month_end", F.lit(column).alias("series"), F.col(column).alias("value"))


def daily_pnl(hourly: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Balancing P&L per pair and local calendar day, with the number of hours."""
    return hourly.withColumn("day", local_date("delivery_start", tz)).groupBy(*PAIR, "day").agg(
        *[F.sum(c).alias(c) for c in PNL_COLUMNS], F.count(F.lit(1)).alias("hours")
    )


def cumulative_pnl(monthly: DataFrame) -> DataFrame:
    """Running total of monthly portfolio P&L per pair.

    The window holds one pair's months, a few dozen rows, however many pairs there are.
    """
    upto = Window.partitionBy(*PAIR).orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        *PAIR, "month_end", F.col("pnl_balancing_portfolio").alias("monthly"),
        F.sum("pnl_balancing_portfolio").over(upto).alias("cumulative"),
    )


def netting_benefit(monthly: DataFrame) -> DataFrame:
    """Portfolio P&L minus the sum of the three segment P&Ls per pair and month."""
    segments = F.col("pnl_balancing_b2b") + F.col("pnl_balancing_b2c") + F.col("pnl_balancing_prod")
    return monthly.select(
        *PAIR, "month_end", segments.alias("segments_sum"), F.col("pnl_balancing_portfolio").alias("portfolio"),
        without_negative_zero(F.col("pnl_balancing_portfolio") - segments).alias("benefit"),
    )


def top_loss_portfolios(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The `k` pairs with the lowest portfolio P&L in each month.

    The rank filter becomes a partial window-group limit before the shuffle,
    so each month's final ranking sees at most `k` rows per input partition.
    """
    order = Window.partitionBy("month_end").orderBy(F.col("pnl_balancing_portfolio").asc(), *[F.col(c).asc() for c in PAIR])
    ranked = monthly.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("month_end", F.col("rank").cast("int"), *PAIR, "pnl_balancing_portfolio")


def extreme_deviation_hours(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The `k` hours of largest absolute net deviation per pair; ties by earlier hour."""
    order = Window.partitionBy(*PAIR).orderBy(F.abs("odchylka_mnozstvi").desc(), F.col("delivery_start").asc())
    ranked = hourly.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(*PAIR, F.col("rank").cast("int"), "delivery_start", "odchylka_mnozstvi",
                         "system_imbalance", "pnl_balancing_portfolio")


def hourly_pnl_profile(hourly: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Mean portfolio P&L and net deviation by local clock hour per pair."""
    return hourly.withColumn("hour_of_day", local_hour("delivery_start", tz)).groupBy(*PAIR, "hour_of_day").agg(
        F.avg("pnl_balancing_portfolio").alias("avg_pnl"),
        F.avg("odchylka_mnozstvi").alias("avg_deviation"),
        F.count(F.lit(1)).alias("hours"),
    )


def imbalance_unit_cost(hourly: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Portfolio P&L per MWh of deviation volume, per pair and local month."""
    volume = F.abs("kladna_odchylka_mnozstvi") + F.abs("zaporna_odchylka_mnozstvi")
    sums = with_month_end(hourly, tz).groupBy(*PAIR, "month_end").agg(
        F.sum("pnl_balancing_portfolio").alias("pnl"), F.sum(volume).alias("volume")
    )
    return sums.withColumn("unit_cost", F.when(F.col("volume") != 0, F.try_divide(F.col("pnl"), F.col("volume"))))


def counter_price_share(hourly: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Share of deviation volume that settles at the counter price, per pair and local month."""
    legs = [F.col("kladna_odchylka_mnozstvi"), F.col("zaporna_odchylka_mnozstvi")]
    system = F.col("system_imbalance")
    counter = sum((F.when(at_counter_price(q, system), F.abs(q)).otherwise(F.lit(0.0)) for q in legs), F.lit(0.0))
    volume = sum((F.abs(q) for q in legs), F.lit(0.0))
    sums = with_month_end(hourly, tz).groupBy(*PAIR, "month_end").agg(
        F.sum(counter).alias("counter_volume"), F.sum(volume).alias("volume")
    )
    return sums.withColumn("share", F.when(F.col("volume") != 0, F.try_divide(F.col("counter_volume"), F.col("volume"))))


def forecast_accuracy(hourly: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Forecast error per pair, segment and local month: MAE, bias, metered volume and WAPE.

    Hours are summed per month for all segments side by side; only the sums become a
    row per segment.
    """
    def errors(segment: str) -> Column:
        dev, met = F.col(f"deviation_{segment}"), F.col(f"metering_{segment}")
        return F.struct(
            F.lit(segment).alias("segment"), F.avg(F.abs(dev)).alias("mae"), F.avg(dev).alias("bias"),
            F.sum(met).alias("metered"), F.sum(F.abs(dev)).alias("absolute"), F.count(F.lit(1)).alias("hours"),
        )

    sums = with_month_end(hourly, tz).groupBy(*PAIR, "month_end").agg(F.array(*map(errors, SEGMENTS)).alias("errors"))
    wape = F.when(F.col("metered") != 0, F.try_divide("absolute", "metered"))
    return sums.select(*PAIR, "month_end", F.inline("errors")).select(
        *PAIR, "segment", "month_end", "mae", "bias", "metered", wape.alias("wape"), "hours"
    )


def pnl_rollup(hourly: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Portfolio P&L by pair and month with subtotals per zone and month, per month, and in total."""
    levels = {0: "portfolio", 1: "zone", 3: "month", 7: "all"}
    keys, amounts = ["month_end", "balance_zone", "portfolio_id"], ["pnl_balancing_portfolio", "odchylka_mnozstvi"]
    # A roll-up copies its input once per level, so it gets monthly sums instead of hours.
    monthly = with_month_end(hourly, tz).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in amounts], F.count(F.lit(1)).alias("hours")
    )
    rolled = monthly.rollup(*keys).agg(
        *[F.sum(c).alias(c) for c in [*amounts, "hours"]], F.grouping_id().alias("_gid")
    )
    level = F.lit(None).cast("string")
    for gid, name in levels.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return rolled.select(level.alias("level"), "portfolio_id", "balance_zone", "month_end",
                         "pnl_balancing_portfolio", "odchylka_mnozstvi", "hours")


def pnl_quantiles(hourly: DataFrame, accuracy: int = 10_000, tz: str = MARKET_TZ) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of hourly portfolio P&L per pair and month.

    `percentile_approx` keeps a mergeable sketch per group, so it aggregates
    map-side; its rank error is at most 1/accuracy of the group's rows.
    """
    q = F.percentile_approx("pnl_balancing_portfolio", [0.05, 0.5, 0.95], accuracy)
    sums = with_month_end(hourly, tz).groupBy(*PAIR, "month_end").agg(q.alias("_q"), F.count(F.lit(1)).alias("hours"))
    return sums.select(*PAIR, "month_end", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                       F.col("_q")[2].alias("p95"), "hours")


def hourly_panel_data(hourly: DataFrame, panels: list[str] | None = None) -> DataFrame:
    """Chart rows: per hourly row, panel and shown series, the unit and the value."""
    from gridsettle.config import DEFAULT_PANELS
    panels = DEFAULT_PANELS if panels is None else panels
    unknown = [p for p in panels if p not in PANEL_COLUMNS]
    if unknown:
        raise ValueError(f"unknown panels {unknown}; choose from {list(PANEL_COLUMNS)}")
    entries = [
        F.struct(F.lit(p).alias("panel"), F.lit(c).alias("series"), F.lit(u).alias("unit"), F.col(c).alias("value"))
        for p in panels for c, u in zip(PANEL_COLUMNS[p], PANEL_UNITS, strict=True)
    ]
    return hourly.select(*PAIR, "delivery_start", F.explode(F.array(*entries)).alias("e")).select(
        *PAIR, "delivery_start", "e.panel", "e.series", "e.unit", "e.value"
    )


def panel_chart_points(hourly: DataFrame, dt_from: str, dt_to: str, width: int, panels: list[str] | None = None) -> DataFrame:
    """The points that draw the chart series between two instants on `width` pixel columns without losing a peak.

    Of each pair, series and pixel column the first, last, lowest and highest hour stay,
    of equal values the earliest; so the result has at most four points a column and
    series, however long the range.
    """
    panels = list(PANEL_COLUMNS) if panels is None else panels
    start, end = (int(parse_instant_param(t).timestamp()) for t in (dt_from, dt_to))
    since = F.unix_seconds("delivery_start") - start
    pixel = F.least(F.floor(width * since / F.lit(max(end - start, 1))), F.lit(width - 1)).cast("int")
    at = F.col("delivery_start")

    def kept(series: str) -> Column:
        value = F.col(series).alias("value")
        ends = [pick(F.struct(at.alias("hour"), value)) for pick in (F.min, F.max)]
        lowest = F.min(F.struct(value, at.alias("hour")))
        highest = F.min(F.struct((-F.col(series)).alias("turned"), at.alias("hour"), value))
        return F.array_distinct(F.array(*[F.struct(p["hour"].alias("hour"), p["value"].alias("value")) for p in (*ends, lowest, highest)]))

    shown = sorted({c for p in panels for c in PANEL_COLUMNS[p]})
    columns = slice_time_range(hourly, dt_from, dt_to).groupBy(*PAIR, pixel.alias("pixel")).agg(*[kept(c).alias(c) for c in shown])
    entries = [F.struct(F.lit(p).alias("panel"), F.lit(c).alias("series"), F.lit(u).alias("unit"), F.col(c).alias("points"))
               for p in panels for c, u in zip(PANEL_COLUMNS[p], PANEL_UNITS, strict=True)]
    series = columns.select(*PAIR, "pixel", F.inline(F.array(*entries)))
    return series.withColumn("point", F.explode("points")).select(
        *PAIR, F.col("point.hour").alias("delivery_start"), "panel", "series", "pixel", "unit", F.col("point.value").alias("value"))


def repriced_portfolio_pnl(hourly: DataFrame, system_col: str) -> F.Column:
    """Portfolio P&L of an hourly row with the system imbalance taken from `system_col`."""
    price, counter = "imbalance", "counter_imbalance"
    return without_negative_zero(
        balancing_cost("kladna_odchylka_mnozstvi", system_col, price, counter)
        + balancing_cost("zaporna_odchylka_mnozstvi", system_col, price, counter)
    )


def deviation_attribution(unit_costs: DataFrame) -> DataFrame:
    """Month-on-month change of portfolio P&L split into a volume and a price effect.

    With P&L = volume x unit cost, the change against the pair's previous month
    with hours is (volume - previous volume) x previous unit cost, the volume
    effect, plus volume x (unit cost - previous unit cost), the price effect.
    The first month of a pair, and months next to one without volume, have
    NULL effects. The window holds one pair's months.
    """
    by_month = Window.partitionBy(*PAIR).orderBy("month_end")
    prev = unit_costs.select(
        *PAIR, "month_end", "pnl", "volume", "unit_cost",
        F.lag("pnl").over(by_month).alias("_pnl0"), F.lag("volume").over(by_month).alias("_vol0"),
        F.lag("unit_cost").over(by_month).alias("_cost0"),
    )
    volume_effect = (F.col("volume") - F.col("_vol0")) * F.col("_cost0")
    price_effect = F.col("volume") * (F.col("unit_cost") - F.col("_cost0"))
    return prev.select(
        *PAIR, "month_end", "pnl", F.col("_pnl0").alias("previous_pnl"),
        without_negative_zero(F.col("pnl") - F.col("_pnl0")).alias("change"),
        without_negative_zero(volume_effect).alias("volume_effect"),
        without_negative_zero(price_effect).alias("price_effect"),
    )


def spot_purchase_cost(hourly: DataFrame, day_ahead: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Day-ahead cost of each segment's forecast volume per pair and month, beside its balancing P&L.

    `day_ahead` holds balance_zone, delivery_start and day_ahead, the price. Hours
    without a price are counted and left out of volume, cost and market price.
    """
    prices = day_ahead.select("balance_zone", "delivery_start", "day_ahead")
    priced = with_month_end(hourly.join(prices, ["balance_zone", "delivery_start"], "left"), tz)

    def segment(s: str) -> Column:
        volume, price = F.col(f"vspot_{s}"), F.col("day_ahead")
        return F.struct(
            F.lit(s).alias("segment"),
            F.coalesce(F.sum(F.when(price.isNotNull(), volume)), F.lit(0.0)).alias("volume"),
            F.coalesce(F.sum(volume * price), F.lit(0.0)).alias("cost"),
            F.sum(f"pnl_balancing_{s}").alias("pnl"),
        )

    months = priced.groupBy(*PAIR, "month_end").agg(
        F.array(*map(segment, SEGMENTS)).alias("segments"),
        F.avg("day_ahead").alias("market_price"),
        F.count(F.when(F.col("day_ahead").isNull(), F.lit(1))).alias("unpriced_hours"),
    )
    paid = F.when(F.col("volume") != 0, F.col("cost") / F.col("volume"))
    return months.select("*", F.inline("segments")).select(
        *PAIR, "segment", "month_end", "volume", "cost", paid.alias("paid_price"), "market_price", "unpriced_hours", "pnl")
