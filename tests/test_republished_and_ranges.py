"""Versions of settled hours, latest against largest readings, and P&L over any range from stored summaries."""

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridsettle import jobs
from gridsettle.config import PNL_COLUMNS
from gridsettle.functions.timezones import instant_literal
from gridsettle.operators.republished import known_spans, pivot_largest_and_latest
from gridsettle.operators.reports import monthly_pnl
from gridsettle.plans.settlement import hourly_settlement
from gridsettle.sources.tables import SettlementTables
from tests.duck import rows, same_rows


def test_history_holds_every_point_in_time(spark, sf001):
    history = jobs.settlement_history(spark, sf001).cache()
    hourly = jobs.hourly_settlement(spark, sf001)
    assert same_rows(rows(history.filter("known_to IS NULL").select(hourly.columns).collect()), rows(hourly.collect()))
    known = sorted(r[0] for r in history.select(F.date_format("known_from", "yyyy-MM-dd HH:mm:ss+00:00")).distinct().collect())
    for cutoff in (known[0], known[len(known) // 2], known[-2]):
        at = instant_literal(cutoff)
        then = history.filter((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
        expected = rows(jobs.settlement_as_known_at(spark, sf001, cutoff).collect())
        assert expected and same_rows(rows(then.select(hourly.columns).collect()), expected)


def test_many_readings_are_dealt_to_more_tasks(spark, sf001, monkeypatch):
    usual = jobs.settlement_history(spark, sf001)
    monkeypatch.setattr(jobs, "READINGS_PER_TASK", 500)
    dealt = jobs.settlement_history(spark, sf001)
    parts = SettlementTables.load(spark, sf001).portfolio_readings.count() // 500
    assert parts > 8 and f", {parts})" in dealt._jdf.queryExecution().executedPlan().toString()
    assert same_rows(rows(dealt.collect()), rows(usual.collect()))


def test_equal_states_are_one_span(spark):
    states = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 5.0), ("a", 3, None), ("a", 4, None), ("a", 6, 5.0), ("b", 2, None)],
                                   "key string, known_from int, value double")
    got = {tuple(r) for r in known_spans(states, ["key"], ["value"]).collect()}
    assert got == {("a", 1, 3, 5.0), ("a", 3, 6, None), ("a", 6, None, 5.0), ("b", 2, None, None)}


def test_latest_reading_with_ties_and_missing_values(spark):
    readings = spark.createDataFrame(
        [("z", "x", 9.0, 1), ("z", "x", 2.0, 3), ("z", "x", 4.0, 3), ("z", "x", None, 5), ("z", "y", 1.0, None), ("w", "x", None, 1)],
        "zone string, name string, value double, published_at int")
    got = {tuple(r) for r in pivot_largest_and_latest(readings, ["zone"], ["x", "y"]).collect()}
    assert got == {("z", 9.0, 1.0, 4.0, 1.0)}


def test_impact_equals_settling_the_latest_readings_alone(spark, sf001):
    """Readings picked in pandas and settled as usual give the same monthly P&L."""
    tables = SettlementTables.load(spark, sf001)

    def latest(readings, catalog, time, value, series):
        known = pd.merge(readings.toPandas(), catalog.toPandas()[["id", *series]], on="id")
        known["_value"] = pd.to_numeric(known["value"].astype(str).str.replace(",", "."), errors="coerce")
        with_offset = known[time].where(known[time].str.len() > 19, known[time] + "+00:00")
        known["_hour"] = pd.to_datetime(with_offset, utc=True, format="ISO8601", errors="coerce")
        known = known.dropna(subset=["_value", "_hour"]).sort_values(["published_at", "_value"])
        picked = known.drop_duplicates([*series, "_hour"], keep="last")
        return spark.createDataFrame(picked[readings.columns], readings.schema)

    chosen = tables.portfolio_catalog.filter(F.col("type").isin("Aktualni", "prediction") & (F.col("commodity") == "EE"))
    prices = latest(tables.price_readings, tables.price_catalog.filter("commodity = 'EE'"), "delivery_start", "value", ["balance_zone", "name"])
    volumes = latest(tables.portfolio_readings, chosen, "delivery_datetime", "value", ["portfolio_id", "balance_zone", "name"])
    alone = monthly_pnl(hourly_settlement(tables.replace(price_readings=prices, portfolio_readings=volumes)))
    pair_month = ["portfolio_id", "balance_zone", "month_end"]
    impact = jobs.latest_reading_impact(spark, sf001).cache()
    wide = impact.groupBy(*pair_month).pivot("segment", ["b2b", "b2c", "prod", "portfolio"]).agg(F.first("pnl_latest"))
    assert same_rows(rows(wide.collect()), rows(alone.join(wide.select(*pair_month), pair_month).select(*pair_month, *PNL_COLUMNS).collect()))
    assert impact.filter("changed_hours > 0").count() > 0
    assert impact.filter("abs(pnl_latest - pnl_maximum - impact) > 1e-4").count() == 0


def check_ranges(spark, summaries, hourly, ranges):
    """Compare stored answers with all hours of each range."""
    hours = hourly.toPandas()
    hours["delivery_start"] = pd.to_datetime(hours["delivery_start"], utc=True)
    got = {(r.portfolio_id, r.balance_zone, r.dt_from, r.dt_to): r for r in summaries.totals(spark, ranges).collect()}
    expected = 0
    for lo, hi in {(pd.Timestamp(a).tz_convert("UTC"), pd.Timestamp(b).tz_convert("UTC")) for a, b in ranges}:
        within = hours[(hours.delivery_start >= lo) & (hours.delivery_start <= hi)]
        for pair, group in within.groupby(["portfolio_id", "balance_zone"]):
            expected += 1
            [row] = [r for k, r in got.items() if k[:2] == pair and pd.Timestamp(k[2].astimezone()) == lo and pd.Timestamp(k[3].astimezone()) == hi]
            assert row.hours == len(group)
            assert [row[c] for c in PNL_COLUMNS] == pytest.approx([group[c].sum() for c in PNL_COLUMNS], abs=1e-4)
            pnl = group.pnl_balancing_portfolio
            for p, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
                assert (pnl == value).any() and (pnl < value).mean() <= p + 0.01 and (pnl <= value).mean() >= p - 0.01
    assert len(got) == expected > 0
