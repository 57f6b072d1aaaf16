"""Approximate reports against brute-force exact answers."""

from collections import defaultdict

from pyspark.sql import functions as F

from gridsettle import jobs
from gridsettle.operators.reports import with_month_end
from gridsettle.plans import readings


def test_pnl_quantiles_within_one_percent_rank(spark, sf01):
    approx = {(r["portfolio_id"], r["balance_zone"], r["month_end"]): r
              for r in jobs.pnl_quantiles_approx(spark, sf01).collect()}
    values = defaultdict(list)
    hourly = with_month_end(jobs.hourly_settlement(spark, sf01))
    for r in hourly.select("portfolio_id", "balance_zone", "month_end", "pnl_balancing_portfolio").collect():
        values[(r[0], r[1], r[2])].append(r[3])
    assert approx.keys() == values.keys()
    for key, vals in values.items():
        n = len(vals)
        assert approx[key]["hours"] == n
        for p, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = approx[key][col]
            assert v in vals
            assert sum(x < v for x in vals) / n <= p + 0.01
            assert sum(x <= v for x in vals) / n >= p - 0.01


def test_active_series_within_five_percent(spark, sf01):
    approx = {(r["balance_zone"], r["month_end"]): r for r in readings.active_series_approx(spark, sf01).collect()}
    exact_rows = readings.resolve_series_job(spark, sf01).filter(
        F.col("delivery_start").isNotNull() & F.col("value").isNotNull())
    exact = with_month_end(exact_rows).groupBy("balance_zone", "month_end").agg(
        F.count_distinct("id").alias("series"), F.count_distinct("portfolio_id").alias("portfolios"),
        F.count(F.lit(1)).alias("readings")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r["balance_zone"], r["month_end"])]
        assert a["readings"] == r["readings"]
        assert abs(a["series"] - r["series"]) <= 0.05 * r["series"]
        assert abs(a["portfolios"] - r["portfolios"]) <= 0.05 * r["portfolios"]
