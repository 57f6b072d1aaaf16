"""Market data jobs: typing, stamping and resolving the system imbalance extracts.

Each job takes a SparkSession and the folder of input tables; stored outputs go
below the shared folder named by `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.config import MARKET_TZ, REVISIONS
from gridsettle.operators import extract_quality
from gridsettle.operators.catalog import build_catalog, market_catalog, market_series_id
from gridsettle.operators.line_repair import repair_lines
from gridsettle.operators.reshape import unpivot_measures
from gridsettle.operators.revisions import align_revisions, current_revision
from gridsettle.functions.timezones import local_midnight, local_month_end, plus_hours
from gridsettle.operators.timeline import extract_extent as extent_of
from gridsettle.operators.timeline import hourly_index, hourly_index_keyed, line_positions
from gridsettle.session import new_run_dir
from gridsettle.sources.extracts import VALUE_COLUMN, scan_revision_extracts
from gridsettle.sources.tables import EXTRACTS, read_table


def _typed(spark: SparkSession, source: str, strict: bool = True) -> DataFrame:
    return scan_revision_extracts(read_table(spark, source, EXTRACTS), strict=strict)


def scan_revision_csv(spark: SparkSession, source: str) -> DataFrame:
    """Raw extract rows typed by column name: zone, revision, day, hour and value."""
    return _typed(spark, source)


def stamped_positional(spark: SparkSession, source: str) -> DataFrame:
    """Extract rows stamped by file position."""
    return hourly_index(_typed(spark, source))


def stamped_keyed(spark: SparkSession, source: str) -> DataFrame:
    """Extract rows stamped from their own day and hour."""
    return hourly_index_keyed(_typed(spark, source))


def extract_extent(spark: SparkSession, source: str) -> DataFrame:
    """Earliest day and row count per extract file."""
    return extent_of(_typed(spark, source))


def current_system_imbalance(spark: SparkSession, source: str) -> DataFrame:
    """Best available system imbalance per zone and hour, over all time."""
    return current_revision(stamped_positional(spark, source))


def revision_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Revisions side by side per zone and hour, with the current value."""
    return align_revisions(stamped_positional(spark, source))


def revision_drift(spark: SparkSession, source: str, tz: str = MARKET_TZ) -> DataFrame:
    """Distance of revisions V0 and V1 from V2 per zone and local month."""
    def drift(revision: str) -> Column:
        # Null unless both revisions have a value, so aggregates skip the hour.
        value, final = F.col(f"value_{revision.lower()}"), F.col("value_v2")
        diff = value - final
        return F.struct(
            F.lit(revision).alias("revision"), F.count(diff).alias("hours"), F.avg(diff).alias("mean_diff"),
            F.avg(F.abs(diff)).alias("mean_abs_diff"), F.max(F.abs(diff)).alias("max_abs_diff"),
            F.count(F.when(F.signum(value) != F.signum(final), F.lit(1))).alias("sign_flips"),
        )

    months = revision_matrix(spark, source).groupBy(
        "balance_zone", local_month_end("delivery_start", tz).alias("month_end")
    ).agg(F.array(drift("V0"), drift("V1")).alias("drifts"))
    return months.select("balance_zone", "month_end", F.inline("drifts")).filter(F.col("hours") > 0)


def system_imbalance_sign_stats(spark: SparkSession, source: str, tz: str = MARKET_TZ) -> DataFrame:
    """Long, short and zero hours of the current system imbalance per zone and local month."""
    cur = current_system_imbalance(spark, source).withColumn("month_end", local_month_end("delivery_start", tz))
    s = F.col("system_imbalance")
    return cur.groupBy("balance_zone", "month_end").agg(
        F.count(F.when(s > 0, F.lit(1))).alias("positive_hours"),
        F.count(F.when(s < 0, F.lit(1))).alias("negative_hours"),
        F.count(F.when(s == 0, F.lit(1))).alias("zero_hours"),
        F.avg(s).alias("mean"),
        F.min(s).alias("min"),
        F.max(s).alias("max"),
    )


def market_catalog_job(spark: SparkSession, source: str) -> DataFrame:
    """Catalog of system imbalance series: one row per zone and revision, plus current."""
    return build_catalog(read_table(spark, source, EXTRACTS))


def ingest_revision(typed: DataFrame, file_name: str, tz: str = MARKET_TZ) -> tuple[DataFrame, DataFrame]:
    """One extract file as (catalog row, long readings ordered by delivery_start).

    Only rows of `file_name` are read; the filter reaches the scan. Rows are
    stamped by position and rows without a value are dropped.
    """
    rows = typed.filter(F.col("file_name") == file_name)
    stamped = hourly_index(rows, tz).filter(F.col("value").isNotNull())
    catalog = market_catalog(
        rows.select("balance_zone", F.col("revision").alias("type")).filter(F.col("balance_zone").isNotNull())
        .distinct()
    )
    readings = stamped.join(
        catalog.select("id", "balance_zone", F.col("type").alias("revision")), ["balance_zone", "revision"], "inner"
    ).select("id", "delivery_start", "value").orderBy("delivery_start")
    return catalog, readings


def ingest_revision_job(spark: SparkSession, source: str, file_name: str = "sysimb_north_v0.csv") -> DataFrame:
    """Long readings of one extract file, tagged with its series id."""
    return ingest_revision(_typed(spark, source), file_name)[1]


def market_readings(typed: DataFrame, order: list[str] | None = None, tz: str = MARKET_TZ,
                    measure: str = VALUE_COLUMN) -> DataFrame:
    """Readings of every revision file plus the derived current series, with id, zone and type."""
    order = order or REVISIONS
    stamped = hourly_index(typed, tz)
    revisions = stamped.filter(F.col("value").isNotNull() & F.col("balance_zone").isNotNull()).select(
        "balance_zone", F.col("revision").alias("type"), "delivery_start", "value"
    )
    current = current_revision(stamped, order).select(
        "balance_zone", F.lit("current").alias("type"), "delivery_start", F.col("system_imbalance").alias("value")
    )
    rows = revisions.unionByName(current)
    return rows.select(market_series_id(measure).alias("id"), "balance_zone", "type", "delivery_start", "value")


def prepare_market_data(typed: DataFrame, out_dir: str, tz: str = MARKET_TZ,
                        measure: str = VALUE_COLUMN) -> tuple[str, str]:
    """Store the market catalog and readings below `out_dir`; a rerun replaces both.

    A day text that does not parse fails the job. Readings are stored
    range-partitioned and sorted by delivery_start. Returns the paths of the
    catalog and readings tables.
    """
    catalog_path, readings_path = f"{out_dir}/market_catalog", f"{out_dir}/market_readings"
    readings = market_readings(typed, tz=tz, measure=measure)
    catalog = market_catalog(
        typed.select("balance_zone", F.col("revision").alias("type")).filter(F.col("balance_zone").isNotNull())
        .distinct().unionByName(
            typed.select("balance_zone", F.lit("current").alias("type")).filter(F.col("balance_zone").isNotNull())
        ).distinct(),
        measure,
    )
    readings.orderBy("delivery_start", "id").write.mode("overwrite").parquet(readings_path)
    catalog.write.mode("overwrite").parquet(catalog_path)
    return catalog_path, readings_path


def prepare_market_data_job(spark: SparkSession, source: str) -> DataFrame:
    """Prepare the market tables in a fresh folder and return the stored readings."""
    _, readings_path = prepare_market_data(_typed(spark, source), new_run_dir(spark, "market"))
    return spark.read.parquet(readings_path)


def unpivot_extract_measures(spark: SparkSession, source: str, measures: list[str] | None = None,
                             tz: str = MARKET_TZ) -> DataFrame:
    """Positionally stamped extract rows as (file_name, instant, source column, value), missing values dropped."""
    measures = measures or [VALUE_COLUMN]
    typed = scan_revision_extracts(read_table(spark, source, EXTRACTS), measures=measures)
    positioned = line_positions(typed)
    stamped = positioned.select(
        "file_name", plus_hours(local_midnight("first_day", tz), F.col("position")).alias("delivery_start"), *measures
    )
    return unpivot_measures(stamped, ["file_name", "delivery_start"], measures)


def extract_day_check(spark: SparkSession, source: str) -> DataFrame:
    """Local days of extract files whose rows do not match the day's hours."""
    return extract_quality.extract_day_check(_typed(spark, source))


def extract_position_drift(spark: SparkSession, source: str) -> DataFrame:
    """Per file, where positional and day-and-hour stamping disagree."""
    return extract_quality.extract_position_drift(_typed(spark, source))


def repair_extract_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines of all revision files with their true hours, lost hours and surplus lines."""
    return repair_lines(_typed(spark, source))
