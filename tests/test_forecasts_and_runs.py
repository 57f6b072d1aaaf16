"""Hand-worked forecasts and settlement runs. All volumes and prices are made up for the tests."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridsettle import jobs
from gridsettle.operators import forecast
from gridsettle.operators.forecast import PAIR, held_out, learned_volumes
from gridsettle.plans import readings
from gridsettle.plans.runs import monthly_runs, run_pnl

READINGS = ("portfolio_id long, balance_zone string, name string, delivery_start timestamp, value double, "
            "published_at timestamp")
NOON = datetime(2023, 6, 29, 12)


def test_learned_volume_is_the_median_of_published_weeks(spark):
    week = timedelta(days=7)
    rows = [(1, "Z", "spotreba_c", NOON - k * week, v, NOON - k * week + timedelta(days=1))
            for k, v in ((1, 10.0), (2, 90.0), (3, 14.0))]
    rows.append((1, "Z", "spotreba_c", NOON - 4 * week, 99.0, NOON))  # known only during the day itself
    rows.append((1, "Z", "vspot_b2c", NOON, 77.0, NOON - 4 * week))  # a supplied forecast teaches nothing
    asked = [(1, "Z", "b2c", NOON), (1, "Z", "b2c", NOON + timedelta(hours=1)), (1, "Z", "b2c", NOON - 2 * week),
             (1, "Z", "b2b", NOON)]
    hours = spark.createDataFrame(asked, "portfolio_id long, balance_zone string, segment string, delivery_start timestamp")
    got = {(r.segment, r.delivery_start): r.learned
           for r in learned_volumes(hours, spark.createDataFrame(rows, READINGS)).collect()}
    # The next hour has no weekly reading: the mean of all published before the day stands in.
    assert got == {("b2c", asked[0][3]): 14.0, ("b2c", asked[1][3]): 38.0, ("b2c", asked[2][3]): 14.0,
                   ("b2b", NOON): None}


def test_latest_forecast_by_each_lead_time(spark):
    day = timedelta(days=1)
    rows = [(1, "Z", "spotreba_c", NOON, 10.0, NOON + day)]
    rows += [(1, "Z", "vspot_b2c", NOON, v, NOON - d * day) for d, v in ((0, 11.0), (2, 7.0), (2, 8.0), (5, 20.0))]
    got = {r.lead_days: (r.metered_hours, r.forecast_hours, r.bias)
           for r in forecast.lead_accuracy(spark.createDataFrame(rows, READINGS)).collect()}
    assert got == {0: (1, 1, 1.0), **{d: (1, 1, -2.0) for d in (1, 2)}, **{d: (1, 1, 10.0) for d in (3, 4, 5)},
                   **{d: (1, 0, None) for d in (6, 7, 8, 9)}}


def test_metered_hours_have_a_forecast(spark, data_root):
    scored = readings.metering_forecast(spark, f"{data_root}/sf0.01").filter("metered is not null")
    assert scored.count() > 0 and scored.filter("forecast is null").count() == 0


def test_learned_forecast_beats_repeating_the_week_before(spark, data_root):
    folder = f"{data_root}/sf0.1"
    hourly = jobs.hourly_settlement(spark, folder).cache()
    long = hourly.groupBy(*PAIR).count().filter("count >= 1344").select(*PAIR)
    meters = [f"metering_{s}" for s in ("b2b", "b2c", "prod")]
    earlier = hourly.select(*PAIR, (F.col("delivery_start") + F.expr("INTERVAL 168 HOURS")).alias("delivery_start"),
                            *[F.col(m).alias(f"old_{m}") for m in meters])
    error = sum(F.abs(F.coalesce(f"old_{m}", F.lit(0.0)) - F.col(m)) for m in meters)
    repeated = held_out(hourly).join(long, PAIR).join(earlier, [*PAIR, "delivery_start"], "left").agg(F.sum(error)).first()[0]
    impact = jobs.forecast_settlement_impact(spark, folder).join(long, PAIR)
    totals = {r.segment: r.error for r in impact.groupBy("segment").agg(F.sum("error_learned").alias("error")).collect()}
    assert totals["all"] < repeated
    assert totals["all"] == pytest.approx(totals["b2b"] + totals["b2c"] + totals["prod"])


def test_true_up_covers_hours_settled_in_both_runs(spark):
    columns = ["value_v0", "value_v1", "value_v2"]
    columns += [f"{name}_{run}" for run in ("V0", "V1", "V2") for name in (
        "imbalance", "counter_imbalance", "kladna_odchylka_mnozstvi", "zaporna_odchylka_mnozstvi")]
    settled = (100.0, 40.0, 2.0, 1.0)
    rows = [
        # V0 long: 2 at 100, -1 at 40. V1 short: 2 at 40, -1 at 100. V2 has no system imbalance.
        (1, "Z", datetime(2023, 6, 1), 5.0, -5.0, None, *settled, *settled, *settled),
        # V0 has no price; V1 lacks the counter price and a leg, which count as 0.
        (1, "Z", datetime(2023, 6, 2), 5.0, 5.0, None, None, None, 2.0, 1.0, 100.0, None, 3.0, None, *settled),
    ]
    schema = "portfolio_id long, balance_zone string, delivery_start timestamp, " + ", ".join(f"{c} double" for c in columns)
    hours = spark.createDataFrame(rows, schema).select(
        *PAIR, "delivery_start", *[run_pnl(run).alias(run) for run in ("V0", "V1", "V2")])
    got = [tuple(r) for r in monthly_runs(hours, "Europe/Prague").orderBy("run").collect()]
    june = (1, "Z", date(2023, 6, 30))
    assert got == [(*june, "V0", 1, 160.0, None, None), (*june, "V1", 2, 280.0, 1, -180.0)]
