"""The stored settlement follows every kind of new row, and the job parameters reach settlement."""

import tempfile

import pytest
from pyspark.sql import functions as F

from gridsettle import jobs
from gridsettle.config import MARKET_TZ
from gridsettle.functions.parsing import instant
from gridsettle.functions.timezones import local_month_end
from gridsettle.plans import settlement, upsert
from gridsettle.plans.settlement import SettlementParams, hourly_settlement, market_hours, require_series
from gridsettle.plans.upsert import SettlementStore
from gridsettle.sources.tables import SettlementTables
from gridsettle.streaming.settlement_stream import SettlementStream


def rows(df) -> set:
    return {tuple(map(str, r)) for r in df.collect()}


@pytest.fixture(scope="module")
def quarter(spark, sf001):
    """The smallest tables, cut to readings delivered in one quarter."""
    tables = SettlementTables.load(spark, sf001)
    span = lambda c: F.col(c).between("2023-10-01", "2024-01-01")
    return tables.replace(price_readings=tables.price_readings.filter(span("delivery_start")).cache(),
                          portfolio_readings=tables.portfolio_readings.filter(span("delivery_datetime")).cache())


def test_store_takes_new_rows_of_every_table(spark, quarter):
    unchecked = SettlementParams(check_series=False)
    late_line = (F.col("file_name") == "sysimb_north_v2.csv") & (F.col("line_no") == 5)
    half = F.col("balance_zone") == "ZN_NORTH"
    start = quarter.replace(extracts=quarter.extracts.filter(~late_line), price_catalog=quarter.price_catalog.filter(half))
    store = SettlementStore(tempfile.mkdtemp(prefix="settlement-"), start)
    store.merge(quarter.price_readings, quarter.portfolio_readings.limit(0))  # one family has no rows yet
    assert store.table(spark).count() == 0
    store.merge(portfolio=quarter.portfolio_readings)
    assert rows(store.table(spark)) == rows(hourly_settlement(start, unchecked))
    stored = {n: store._received(n).count() for n in ("price_readings", "portfolio_readings")}
    store.merge(quarter.price_readings, quarter.portfolio_readings, quarter.extracts, quarter.price_catalog)
    assert rows(store.table(spark)) == rows(hourly_settlement(quarter, unchecked)) != set()
    assert stored == {n: store._received(n).count() for n in stored}


def test_only_readings_of_the_same_time_span_are_compared(spark, quarter, monkeypatch):
    compared = []
    plain = upsert._not_among
    monkeypatch.setattr(upsert, "_not_among", lambda batch, known: compared.append(known.count()) or plain(batch, known))
    store = SettlementStore(tempfile.mkdtemp(prefix="settlement-"), quarter)
    newer = F.col("published_at") >= F.lit("2023-11-15").cast("timestamp")
    store.merge(quarter.price_readings.filter(~newer))
    store.merge(quarter.price_readings.filter(newer))
    assert compared == []
    store.merge(quarter.price_readings.filter(newer))
    assert compared == [quarter.price_readings.filter(newer).count()]
    assert store._received("price_readings").count() == quarter.price_readings.count()


def test_stream_derives_market_hours_once(spark, quarter, monkeypatch):
    root, derived = tempfile.mkdtemp(prefix="settlement-"), []
    monkeypatch.setattr(settlement, "market_hours", lambda *a, **k: derived.append(a) or market_hours(*a, **k))
    newer = F.col("published_at") >= F.lit("2023-11-15").cast("timestamp")
    for part in (~newer, newer):
        quarter.price_readings.filter(part).coalesce(1).write.mode("append").parquet(f"{root}/prices")
        quarter.portfolio_readings.filter(part).coalesce(1).write.mode("append").parquet(f"{root}/volumes")
    stream = SettlementStream(quarter, f"{root}/store", f"{root}/checkpoint")
    query = stream.start(f"{root}/prices", f"{root}/volumes")
    query.awaitTermination()
    assert query.lastProgress["batchId"] >= 1
    assert derived == []  # no batch derives them again
    assert rows(stream.table(spark)) == rows(hourly_settlement(quarter, SettlementParams(check_series=False))) != set()


def test_new_extract_rows_replace_given_market_hours(spark, quarter):
    unchecked = SettlementParams(check_series=False)
    start = quarter.replace(extracts=quarter.extracts.filter(~F.col("file_name").endswith("v2.csv")))
    store = SettlementStore(tempfile.mkdtemp(prefix="settlement-"), start, market=market_hours(start, unchecked, window=False))
    store.merge(quarter.price_readings, quarter.portfolio_readings)
    before = rows(store.table(spark))
    assert before == rows(hourly_settlement(start, unchecked))
    store.merge(extracts=quarter.extracts)
    assert rows(store.table(spark)) == rows(hourly_settlement(quarter, unchecked)) != before


def test_month_of_a_reading_is_that_of_its_parsed_time(spark):
    days = [f"2023-{m:02}-{d:02}" for m in (2, 3, 10, 12) for d in range(1, 32)]
    texts = [f"{d} {t}" for d in days for t in ("00:00:00-18:00", "23:00:00-18:00", "00:00:00+18:00", "23:30:00")]
    times = spark.createDataFrame([(t,) for t in [*texts, "", "no time", "2023-1x-15 00:00:00", None]], "t string")
    parsed = F.coalesce(local_month_end(instant("t"), MARKET_TZ).cast("string"), F.lit("none"))
    assert times.filter(upsert._reading_month("t", MARKET_TZ) != parsed).collect() == []


def test_a_month_without_qualifying_hours_is_emptied(spark, quarter):
    store = SettlementStore(tempfile.mkdtemp(prefix="settlement-"), quarter)
    store.merge(quarter.price_readings, quarter.portfolio_readings)
    assert store.table(spark).count() > 0
    # With an earlier end of the window, no month of the readings qualifies any more.
    closed = SettlementStore(store.root, quarter, SettlementParams(as_of="2023-01-31 00:00:00+00:00", check_series=False))
    closed.merge(quarter.price_readings)
    assert store.table(spark).count() == 0


def test_series_check_runs_few_jobs(spark, sf001):
    tables, context = SettlementTables.load(spark, sf001), spark.sparkContext
    context.setJobGroup("series-check", "series check")
    require_series(tables, SettlementParams())
    started = context.statusTracker().getJobIdsForGroup("series-check")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(started) <= 8  # stages of one collect, not a job per series


def test_jobs_settle_up_to_another_date(spark, sf001):
    as_of = "2023-10-20 22:00:00+00:00"
    last = F.max("delivery_start")
    hourly = jobs.hourly_settlement(spark, sf001, as_of)
    assert str(hourly.agg(last).first()[0]) <= "2023-10-20 22:00:00"
    assert jobs.align_families(spark, sf001, as_of).count() == hourly.count()
    assert jobs.settlement_as_known_at(spark, sf001, "2030-01-01 00:00:00+00:00", as_of).count() == hourly.count()
    months = {str(r[0]) for r in jobs.monthly_pnl(spark, sf001, as_of).select("month_end").collect()}
    assert max(months) == "2023-10-31"
    assert {str(r[0]) for r in jobs.monthly_chart_data(spark, sf001, as_of=as_of).select("month_end").collect()} == months
    missing = jobs.missing_family_hours(spark, sf001, as_of)
    assert missing.agg(F.sum("settled")).first()[0] == hourly.count()
