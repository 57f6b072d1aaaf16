"""Repaired revision files, correction notices and carried prices."""

import random
import tempfile
from datetime import datetime, timedelta
from functools import cache

import pytest
from pyspark.sql import functions as F

from gridsettle import jobs
from gridsettle.operators.line_repair import match_lines, repair_lines
from gridsettle.operators.timeline import hourly_index
from gridsettle.plans import market
from gridsettle.plans.settlement import hourly_settlement
from gridsettle.plans.upsert import SettlementStore
from gridsettle.sources.tables import CORRECTIONS, SettlementTables, read_table

TYPED = "file_name string, line_no int, balance_zone string, revision string, day date, hour int, value double"


def rows(df) -> list:
    return sorted(map(str, df.collect()))


def plain_match(spans) -> list:
    """Every matching tried, the preferred choice first."""

    @cache
    def most(i: int, hour: int) -> int:
        if i == len(spans):
            return 0
        return max([most(i + 1, hour), *(1 + most(i + 1, h + 1) for h in range(max(hour, spans[i][0]), spans[i][1] + 1))])

    matched, hour = [], 0
    for i, (low, high) in enumerate(spans):
        choice = next((h for h in range(max(hour, low), high + 1) if 1 + most(i + 1, h + 1) == most(i, hour)), None)
        matched.append(choice)
        hour = hour if choice is None else choice + 1
    return matched


def test_matching_equals_trying_everything():
    for seed in range(2000):
        rng = random.Random(seed)
        spans = []
        for _ in range(rng.randint(0, 9)):
            day, hour = 4 * rng.randint(0, 3) + 1, rng.randint(1, 16)
            spans.append(rng.choice([(1, 0), (day, day + 3), (hour, hour), (hour, hour)]))
        assert match_lines(spans) == plain_match(tuple(spans))


@pytest.fixture(scope="module")
def whole_file() -> list[tuple]:
    """A made-up file with each hour of 100 local days once, a change to summer time among them."""
    start = datetime(2023, 2, 1).date()
    hours = [(start + timedelta(d), h) for d in range(100) for h in range(1, 24 if d == 53 else 25)]
    return [("sysimb_north_v0.csv", i, "ZN_NORTH", "V0", day, hour, float(i)) for i, (day, hour) in enumerate(hours, 1)]


def test_lost_and_doubled_lines_are_found_in_place(spark, whole_file):
    clean = spark.createDataFrame(whole_file, TYPED)
    stamped = {r.line_no: r.delivery_start for r in hourly_index(clean).collect()}
    repaired = repair_lines(clean).collect()
    assert {r.line_no: r.delivery_start for r in repaired} == stamped and {r.status for r in repaired} == {"kept"}
    rng = random.Random(1)
    lost = {5, 6, 700, 701, 1500}
    lines = [r for r in whole_file if r[1] not in lost]
    lines = [copy for r in lines for copy in [r] * (2 if r[1] in (40, 900) else 1)]
    lines.insert(1200, (*whole_file[0][:4], whole_file[2000][4], 7, -1.0))  # a line of a much later day
    blank = lambda r: (*r[:5], None if rng.random() < 0.02 else r[5], r[6])
    lines = [(r[0], i, *blank(r)[2:]) for i, r in enumerate(lines, 1)]
    rng.shuffle(lines)
    found = repair_lines(spark.createDataFrame(lines, TYPED).repartition(5)).collect()
    assert {r.delivery_start for r in found if r.status == "lost"} == {stamped[i] for i in lost}
    assert sorted(r.value for r in found if r.status == "surplus") == [-1.0, 40.0, 900.0]
    assert all(r.delivery_start == stamped[int(r.value)] for r in found if r.status == "kept")


def test_repair_keeps_every_line_of_the_tables(spark, odd):
    found = market.repair_extract_lines(spark, odd)
    lines = found.where("line_no IS NOT NULL").select("file_name", "line_no")
    typed = market.scan_revision_csv(spark, odd).select("file_name", "line_no").distinct()
    assert lines.exceptAll(typed).isEmpty() and typed.exceptAll(lines).isEmpty()
    doubled = found.where("delivery_start IS NOT NULL").groupBy("file_name", "delivery_start").count().where("count > 1")
    assert doubled.isEmpty()


def test_repair_changes_nothing_in_whole_files(spark, sf001):
    impact = jobs.extract_repair_impact(spark, sf001)
    as_it_stands = {(r.portfolio_id, r.month_end): r.pnl_balancing_portfolio for r in jobs.monthly_pnl(spark, sf001).collect()}
    for r in impact.collect():
        assert r.pnl_before == pytest.approx(as_it_stands[r.portfolio_id, r.month_end])
        assert r.impact == pytest.approx(r.pnl_after - r.pnl_before, abs=1e-6)


def test_notices_in_any_order_give_the_same_table(spark, sf001):
    tables = SettlementTables.load(spark, sf001)
    notices = read_table(spark, sf001, CORRECTIONS)
    tables_after, all_changes = [], []
    half = F.col("notice_id") % 2 == 0
    for batches in ([notices], [notices.where(~half), notices.where(half)]):
        store = SettlementStore(tempfile.mkdtemp(prefix="settlement-"), tables)
        store.merge(tables.price_readings, tables.portfolio_readings)
        before = rows(store.table(spark))
        all_changes.append([store.correct(batch) for batch in batches])
        tables_after.append(rows(store.table(spark)))
    assert before == rows(hourly_settlement(tables)) and tables_after[0] == tables_after[1] != before
    changes = all_changes[0][0].groupBy("change").count().collect()
    assert sum({"inserted": 1, "deleted": -1}.get(r.change, 0) * r["count"] for r in changes) == len(tables_after[0]) - len(before)
    assert store.correct(notices).count() == 0 and rows(store.table(spark)) == tables_after[0]


def test_without_carrying_settlement_is_as_before(spark, sf001):
    plain = jobs.hourly_settlement(spark, sf001)
    assert rows(jobs.settlement_carried_prices(spark, sf001, max_age=0).select(plain.columns)) == rows(plain)


def test_charts_keep_their_extremes(spark, sf001):
    hourly = jobs.slice_hours(spark, sf001, "2023-01-01 00:00:00+01:00", "2024-03-31 23:00:00+02:00")
    low, high = hourly.agg(F.min("pnl_balancing_b2b"), F.max("pnl_balancing_b2b")).first()
    points = jobs.panel_chart_points(spark, sf001, width=10).where("series = 'pnl_balancing_b2b'")
    assert tuple(points.agg(F.min("value"), F.max("value")).first()) == (low, high) and points.count() <= 40
