"""Stored outputs (text round trip, key merges) and the shape of the physical plans."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from gridsettle import jobs
from gridsettle.plans.market import market_readings, prepare_market_data
from gridsettle.plans.settlement import SettlementParams, hourly_settlement
from gridsettle.plans.upsert import CurrentRevisionStore
from gridsettle.sources.extracts import scan_revision_extracts
from gridsettle.sources.tables import EXTRACTS, SettlementTables, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_revision_store_merges_out_of_order(spark, sf001):
    raw = read_table(spark, sf001, EXTRACTS)
    store = CurrentRevisionStore(tempfile.mkdtemp(prefix="current-"))
    north = raw.filter(F.col("file_name").startswith("sysimb_north"))
    for suffix in ("v2", "v0", "v1", "v1"):
        store.merge(north.filter(F.col("file_name") == f"sysimb_north_{suffix}.csv"))
    got = store.table(spark)
    expected = market_readings(scan_revision_extracts(north)).filter(F.col("type") == "current").select(
        "balance_zone", "delivery_start", F.col("value").alias("system_imbalance"))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_catalog_joins_are_broadcast_and_no_python_runs(spark, sf001):
    hourly = jobs.hourly_settlement(spark, sf001)
    hourly.write.format("noop").mode("overwrite").save()
    plan = _plan(hourly)
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_portfolio_hours_are_not_shuffled_for_the_zone_join(spark, sf001):
    hourly = jobs.hourly_settlement(spark, sf001)
    hourly.write.format("noop").mode("overwrite").save()
    plan = _plan(hourly)
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning(portfolio_id") == 1


def test_top_k_uses_partial_group_limit(spark, sf001):
    top = jobs.extreme_deviation_hours(spark, sf001)
    plan = top._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_retention_filter_is_a_literal_range(spark, sf001):
    tables = SettlementTables.load(spark, sf001)
    plan = hourly_settlement(tables, SettlementParams(check_series=False))._jdf.queryExecution().optimizedPlan()
    assert "2022-12-31 23:00:00" in plan.toString()


def test_hourly_window_partitions_by_block(spark, sf001):
    plan = jobs.hourly_settlement(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "_block" in plan
