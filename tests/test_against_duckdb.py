"""Each job returns the same rows as its DuckDB statement over the same tables."""

import pytest

from gridsettle import jobs
from gridsettle.plans import ingest, market, readings, report, upsert
from tests.duck import assert_same

CASES = [
    (jobs.hourly_settlement, "hourly_settlement"),
    (jobs.align_families, "align_families"),
    (jobs.monthly_pnl, "monthly_pnl"),
    (jobs.zone_monthly_pnl, "zone_monthly_pnl"),
    (jobs.monthly_chart_data, "monthly_chart_data"),
    (jobs.daily_pnl, "daily_pnl"),
    (jobs.cumulative_pnl, "cumulative_pnl"),
    (jobs.netting_benefit, "netting_benefit"),
    (jobs.top_loss_portfolios, "top_loss_portfolios"),
    (jobs.extreme_deviation_hours, "extreme_deviation_hours"),
    (jobs.hourly_pnl_profile, "hourly_pnl_profile"),
    (jobs.imbalance_unit_cost, "imbalance_unit_cost"),
    (jobs.counter_price_share, "counter_price_share"),
    (jobs.forecast_accuracy, "forecast_accuracy"),
    (jobs.pnl_rollup, "pnl_rollup"),
    (jobs.slice_hours, "slice_time_range"),
    (jobs.hourly_panel_data, "hourly_panel_data"),
    (jobs.missing_family_hours, "missing_family_hours"),
    (jobs.pnl_revision_impact, "pnl_revision_impact"),
    (jobs.deviation_attribution, "deviation_attribution"),
    (jobs.spot_purchase_cost, "spot_purchase_cost"),
    (jobs.panel_chart_points, "panel_chart_points"),
    (jobs.settlement_carried_prices, "settlement_carried_prices"),
    (market.scan_revision_csv, "revision_rows"),
    (market.stamped_positional, "hourly_index"),
    (market.stamped_keyed, "hourly_index_keyed"),
    (market.extract_extent, "extract_extent"),
    (market.current_system_imbalance, "current_revision"),
    (market.revision_matrix, "revision_matrix"),
    (market.revision_drift, "revision_drift"),
    (market.system_imbalance_sign_stats, "system_imbalance_sign_stats"),
    (market.market_catalog_job, "market_catalog"),
    (market.ingest_revision_job, "ingest_revision"),
    (market.unpivot_extract_measures, "unpivot_measures"),
    (market.extract_day_check, "extract_day_check"),
    (market.extract_position_drift, "extract_position_drift"),
    (market.prepare_market_data_job, "prepare_market_data"),
    (readings.scan_series_csv, "series_readings"),
    (readings.scan_catalog_csv, "series_catalog"),
    (readings.normalize_timestamps, "normalize_timestamps"),
    (readings.filter_catalog_job, "selected_series"),
    (readings.resolve_series_job, "resolved_readings"),
    (readings.retention_window_job, "retention_window"),
    (readings.zone_price_hours_job, "zone_price_hours"),
    (readings.duplicate_readings_report, "duplicate_readings"),
    (readings.orphan_readings, "orphan_readings"),
    (readings.series_completeness, "series_completeness"),
    (readings.late_readings_report, "late_readings"),
    (readings.required_series_check, "required_series"),
    (readings.portfolio_activity, "portfolio_activity"),
    (readings.price_spread_stats, "price_spread"),
    (readings.price_revision_drift, "price_revision_drift"),
    (readings.forecast_lead_accuracy, "forecast_lead_accuracy"),
    (ingest.readings_ingest_validated, "valid_portfolio_readings"),
    (ingest.price_ingest_validated, "valid_price_readings"),
    (ingest.extract_ingest_validated, "valid_extract_rows"),
    (report.sink_csv_job, "market_readings_text"),
    (report.settlement_report_job, "monthly_pnl"),
    (upsert.current_revision_upsert, "current_revision"),
]


ODD_CASES = [
    (readings.forecast_lead_accuracy, "forecast_lead_accuracy"),
    (jobs.hourly_settlement, "hourly_settlement"),
    (jobs.monthly_pnl, "monthly_pnl"),
    (market.current_system_imbalance, "current_revision"),
    (readings.duplicate_readings_report, "duplicate_readings"),
    (ingest.extract_ingest_validated, "valid_extract_rows"),
]


@pytest.mark.parametrize("job,name", ODD_CASES, ids=[c[1] for c in ODD_CASES])
def test_matches_duckdb_on_odd_tables(spark, odd, job, name):
    """Tables with nulls, repeated rows and repeated keys."""
    assert_same(job(spark, odd), odd, name)


def test_point_in_time_settlement_matches_duckdb(spark, data_root):
    folder = f"{data_root}/sf0.1"
    assert_sql = jobs.SETTLEMENT_AS_KNOWN_AT_SQL
    from tests.duck import TABLES, rows, same_rows
    import duckdb
    from gridsettle import duckdb_sql

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    duckdb_sql.register_tables(con, folder, TABLES)
    expected = rows(con.execute(assert_sql).fetchall())
    got = rows(jobs.settlement_as_known_at(spark, folder).collect())
    assert expected and same_rows(got, expected)


def test_settlement_upsert_equals_full_settlement(spark, sf001):
    assert_same(upsert.settlement_upsert(spark, sf001), sf001, "hourly_settlement")
