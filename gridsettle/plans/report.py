"""The settlement report: market preparation, hourly settlement, monthly P&L and chart data in one run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.config import DEFAULT_DT_FROM, DEFAULT_DT_TO
from gridsettle.operators import reports
from gridsettle.operators.timeline import slice_time_range
from gridsettle.plans.market import prepare_market_data
from gridsettle.plans.settlement import SettlementParams, hourly_settlement
from gridsettle.session import new_run_dir
from gridsettle.sources.extracts import scan_revision_extracts
from gridsettle.sources.tables import SettlementTables


@dataclass(frozen=True)
class ReportPaths:
    """Stored outputs of one settlement report run."""

    market_catalog: str
    market_readings: str
    hourly: str
    monthly: str
    panels: str


def settlement_report(tables: SettlementTables, out_dir: str, params: SettlementParams | None = None,
                      dt_from: str = DEFAULT_DT_FROM, dt_to: str = DEFAULT_DT_TO,
                      panels: list[str] | None = None) -> ReportPaths:
    """Prepare market data, settle every hour and store the hourly, monthly and panel tables.

    Settlement reads the current series from the stored market readings, and the
    monthly and panel tables read the stored hourly table, so each step runs once
    and later steps start from written tables rather than long lineage. Every
    output is overwritten, so a rerun leaves the same content.
    """
    spark = tables.extracts.sparkSession
    catalog_path, readings_path = prepare_market_data(scan_revision_extracts(tables.extracts), out_dir)
    market = spark.read.parquet(readings_path).filter(F.col("type") == "current").select(
        "balance_zone", "delivery_start", F.col("value").alias("system_imbalance")
    )
    hourly_path = f"{out_dir}/hourly_settlement"
    hourly_settlement(tables, params, market).write.mode("overwrite").parquet(hourly_path)
    hourly = spark.read.parquet(hourly_path)
    monthly_path, panels_path = f"{out_dir}/monthly_pnl", f"{out_dir}/hourly_panels"
    reports.monthly_pnl(hourly).write.mode("overwrite").parquet(monthly_path)
    reports.hourly_panel_data(slice_time_range(hourly, dt_from, dt_to), panels).write.mode("overwrite").parquet(
        panels_path)
    return ReportPaths(catalog_path, readings_path, hourly_path, monthly_path, panels_path)


def settlement_report_job(spark: SparkSession, source: str) -> DataFrame:
    """Run the settlement report into a fresh folder and return the stored monthly P&L."""
    paths = settlement_report(SettlementTables.load(spark, source), new_run_dir(spark, "report"))
    return spark.read.parquet(paths.monthly)


def sink_csv_job(spark: SparkSession, source: str) -> DataFrame:
    """Write the prepared market tables as text and return the written reading lines."""
    from gridsettle.sources.csv_text import READING_HEADER, read_text_lines, write_market_csv

    tables = SettlementTables.load(spark, source)
    out = new_run_dir(spark, "market-csv")
    catalog_path, readings_path = prepare_market_data(scan_revision_extracts(tables.extracts), f"{out}/parquet")
    catalog, readings = spark.read.parquet(catalog_path), spark.read.parquet(readings_path)
    _, text_path = write_market_csv(catalog, readings, out)
    return read_text_lines(spark, text_path, READING_HEADER)
