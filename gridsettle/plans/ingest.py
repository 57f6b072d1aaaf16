"""Validated ingestion: every raw row lands in exactly one of two stored tables.

Valid rows are typed and enriched; the others are kept unchanged with the first
reason they fail. The counts of the two tables add up to the input count, and
the job checks that before it returns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsettle.config import MARKET_TZ
from gridsettle.functions.ids import EXTRACT_FILE_PATTERN, extract_revision, extract_zone
from gridsettle.functions.parsing import decimal_comma, delivery_day, instant, nan_to_null
from gridsettle.functions.timezones import hours_of_local_day
from gridsettle.operators.timeline import keyed_instant
from gridsettle.session import new_run_dir
from gridsettle.sources.tables import EXTRACTS, SettlementTables, read_table


@dataclass(frozen=True)
class IngestResult:
    """Paths of the stored tables and their row counts."""

    valid_path: str
    quarantine_path: str
    valid_rows: int
    quarantined_rows: int


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    reason = F.lit(None).cast("string")
    for failed, name in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def split_and_store(classified: DataFrame, raw_columns: list[str], valid_columns: list[str], out_dir: str,
                    expected_rows: int | None = None) -> IngestResult:
    """Write rows without a `_reason` as the valid table and the rest, raw, with their reason.

    `classified` is written once to the run folder and both tables are cut from
    that copy, so the raw input is scanned a single time.
    """
    staged_path = f"{out_dir}/_classified"
    classified.write.mode("overwrite").parquet(staged_path)
    staged = classified.sparkSession.read.parquet(staged_path)
    valid_path, quarantine_path = f"{out_dir}/valid", f"{out_dir}/quarantine"
    staged.filter(F.col("_reason").isNull()).select(*valid_columns).write.mode("overwrite").parquet(valid_path)
    staged.filter(F.col("_reason").isNotNull()).select(*raw_columns, F.col("_reason").alias("reason")).write.mode(
        "overwrite").parquet(quarantine_path)
    spark = classified.sparkSession
    n_valid = spark.read.parquet(valid_path).count()
    n_bad = spark.read.parquet(quarantine_path).count()
    total = staged.count() if expected_rows is None else expected_rows
    if n_valid + n_bad != total:
        raise RuntimeError(f"ingest lost rows: {n_valid} valid + {n_bad} quarantined != {total} input")
    return IngestResult(valid_path, quarantine_path, n_valid, n_bad)


def classify_portfolio_readings(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw portfolio readings with parsed fields, catalog attributes and a failure reason."""
    cat = catalog.select("id", F.col("portfolio_id").cast("bigint").alias("portfolio_id"), "name", "type",
                         "balance_zone", F.lit(True).alias("_known"))
    rows = raw.withColumn("_ts", instant("delivery_datetime")).withColumn("_value", decimal_comma("value"))
    joined = rows.join(cat, "id", "left")
    reason = _first_failure([
        (F.col("_ts").isNull(), "bad_time"),
        (F.col("_value").isNull(), "bad_value"),
        (F.col("_known").isNull(), "unknown_id"),
    ])
    return joined.withColumn("_reason", reason).withColumn("delivery_start", F.col("_ts")).withColumn(
        "value_parsed", F.col("_value"))


def classify_price_readings(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw price readings with parsed fields, catalog attributes and a failure reason."""
    cat = catalog.select("id", "name", "balance_zone", "commodity", "currency", F.lit(True).alias("_known"))
    rows = raw.withColumn("_ts", instant("delivery_start")).withColumn("_value", nan_to_null("value"))
    joined = rows.join(cat, "id", "left")
    reason = _first_failure([
        (F.col("_ts").isNull(), "bad_time"),
        (F.col("_value").isNull(), "bad_value"),
        (F.col("_known").isNull(), "unknown_id"),
    ])
    return joined.withColumn("_reason", reason)


def classify_extract_rows(raw: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Raw extract rows with typed fields, a keyed instant and a failure reason.

    A row repeats an hour when an earlier line of the same file has the same day
    and hour; the window holds the rows of one (file, day, hour), one or two.
    """
    day = delivery_day("den")
    rows = raw.select(
        "*",
        extract_zone("file_name").alias("balance_zone"),
        extract_revision("file_name").alias("revision"),
        day.alias("day"),
        F.col("hodina").cast("int").alias("hour"),
        decimal_comma("systemova_odchylka_mwh").alias("value"),
    )
    same_hour = Window.partitionBy("file_name", "day", "hour").orderBy("line_no")
    ranked = rows.withColumn("_nth", F.row_number().over(same_hour))
    reason = _first_failure([
        (~F.coalesce(F.col("file_name").rlike(EXTRACT_FILE_PATTERN), F.lit(False)), "bad_file_name"),
        (F.col("day").isNull(), "bad_day"),
        (F.col("hour").isNull() | (F.col("hour") < 1) | (F.col("hour") > hours_of_local_day("day", tz)), "bad_hour"),
        (F.col("_nth") > 1, "repeated_hour"),
    ])
    return ranked.withColumn("_reason", reason).withColumn("delivery_start", keyed_instant("day", "hour", tz))


def readings_ingest_validated(spark: SparkSession, source: str) -> DataFrame:
    """Validate portfolio readings into stored valid and quarantine tables; return the valid rows."""
    t = SettlementTables.load(spark, source)
    raw_cols = t.portfolio_readings.columns
    classified = classify_portfolio_readings(t.portfolio_readings, t.portfolio_catalog).select(
        *raw_cols, "portfolio_id", "name", "type", "balance_zone", "delivery_start",
        F.col("value_parsed"), "_reason",
    ).withColumnRenamed("delivery_start", "_delivery_start")
    valid = ["id", "portfolio_id", "name", "type", "balance_zone",
             F.col("_delivery_start").alias("delivery_start"), F.col("value_parsed").alias("value"), "published_at"]
    result = split_and_store(classified, raw_cols, valid, new_run_dir(spark, "portfolio-ingest"),
                             t.portfolio_readings.count())
    return spark.read.parquet(result.valid_path)


def price_ingest_validated(spark: SparkSession, source: str) -> DataFrame:
    """Validate price readings into stored valid and quarantine tables; return the valid rows."""
    t = SettlementTables.load(spark, source)
    raw_cols = t.price_readings.columns
    classified = classify_price_readings(t.price_readings, t.price_catalog).select(
        *raw_cols, "name", "balance_zone", "commodity", "currency", "_ts", "_value", "_reason"
    )
    valid = ["id", "name", "balance_zone", "commodity", "currency", F.col("_ts").alias("delivery_start"),
             F.col("_value").alias("value"), "published_at"]
    result = split_and_store(classified, raw_cols, valid, new_run_dir(spark, "price-ingest"), t.price_readings.count())
    return spark.read.parquet(result.valid_path)


def extract_ingest_validated(spark: SparkSession, source: str) -> DataFrame:
    """Validate extract rows into stored valid and quarantine tables; return the valid rows."""
    raw = read_table(spark, source, EXTRACTS)
    raw_cols = raw.columns
    classified = classify_extract_rows(raw).select(
        *raw_cols, "balance_zone", "revision", "day", "hour", F.col("value").alias("_value"), "delivery_start", "_reason"
    )
    valid = ["file_name", "line_no", "balance_zone", "revision", "day", "hour", F.col("_value").alias("value"),
             "delivery_start"]
    result = split_and_store(classified, raw_cols, valid, new_run_dir(spark, "extract-ingest"), raw.count())
    return spark.read.parquet(result.valid_path)
