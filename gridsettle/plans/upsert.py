"""Stored tables kept current by merging batches of new input rows.

Without a transactional table format, a stored table is a Parquet folder
partitioned by a coarse key (zone, or local month). A merge recomputes only the
partitions that the batch touches, from all inputs received so far, and
replaces exactly those partitions with dynamic partition overwrite; every other
partition stays untouched. Recomputing from the accumulated inputs makes a
merge idempotent: merging the same batch again rewrites the same rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle import duckdb_sql
from gridsettle.config import MARKET_TZ, REVISIONS
from gridsettle.functions.timezones import local_month_end
from gridsettle.operators.catalog import filter_catalog
from gridsettle.operators.corrections import changed_hours, corrected_readings
from gridsettle.operators.revisions import current_revision
from gridsettle.operators.timeline import hourly_index
from gridsettle.plans.settlement import SettlementParams, hourly_settlement, require_series
from gridsettle.sources.extracts import scan_revision_extracts
from gridsettle.functions.parsing import instant
from gridsettle.sources.tables import SettlementTables


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions of `path` that occur in `df`."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
     .parquet(path))


@dataclass(frozen=True)
class CurrentRevisionStore:
    """The current system imbalance per zone and hour, kept under `root`.

    `root/extract_rows` holds every extract row received, partitioned by zone;
    `root/current` holds the current value per zone and instant, partitioned by
    zone. A merge recomputes the zones touched by the batch.
    """

    root: str
    tz: str = MARKET_TZ
    revisions: tuple[str, ...] = tuple(REVISIONS)

    @property
    def rows_path(self) -> str:
        return f"{self.root}/extract_rows"

    @property
    def current_path(self) -> str:
        return f"{self.root}/current"

    def merge(self, raw_rows: DataFrame) -> None:
        """Merge raw extract rows of one or more files; lower revisions never override higher ones."""
        spark = raw_rows.sparkSession
        typed = scan_revision_extracts(raw_rows).filter(F.col("balance_zone").isNotNull())
        zones = [r[0] for r in typed.select("balance_zone").distinct().collect()]
        if not zones:
            return
        stored_rows = typed.withColumn("zone", F.col("balance_zone"))
        key = ["file_name", "line_no"]
        fresh = stored_rows.dropDuplicates(key)
        if _exists(spark, self.rows_path):
            fresh = fresh.join(spark.read.parquet(self.rows_path).select(*key), key, "left_anti")
        fresh.write.mode("append").partitionBy("zone").parquet(self.rows_path)
        received = spark.read.parquet(self.rows_path).filter(F.col("zone").isin(zones)).drop("zone")
        current = current_revision(hourly_index(received, self.tz), list(self.revisions))
        _replace_partitions(current.withColumn("zone", F.col("balance_zone")), self.current_path, "zone")

    def table(self, spark: SparkSession) -> DataFrame:
        """The stored current series: balance_zone, delivery_start, system_imbalance."""
        return spark.read.parquet(self.current_path).select("balance_zone", "delivery_start", "system_imbalance")


def _not_among(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Rows of `batch` that `known` lacks; nulls equal nulls."""
    old = known.select(*[F.col(c).alias(f"_known_{c}") for c in batch.columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in batch.columns])
    return batch.join(old, same, "left_anti")


def _reading_month(time: str, tz: str) -> Column:
    """Last day of the local month in which a reading is stored, as text; `none` if its time does not parse.

    No offset moves an hour by more than two days, so within a month the date in the
    text tells the month, and only texts near its ends are parsed. Settlement parses
    every time itself, so a text that is malformed after its date does no harm there.
    """
    day = F.when(F.substring(time, 9, 2).between("03", "26"), F.substring(time, 1, 10).try_cast("date"))
    return F.coalesce(F.coalesce(F.last_day(day), local_month_end(instant(time), tz)).cast("string"), F.lit("none"))


# The time column of each table of readings.
READING_TIMES = {"price_readings": "delivery_start", "portfolio_readings": "delivery_datetime"}
# Folder of the notices received.
NOTICES = "reading_corrections"


@dataclass(frozen=True)
class SettlementStore:
    """The hourly settlement table kept under `root`, partitioned by local month.

    `tables` holds the catalogs and extracts known at the start. `root` holds a folder
    for all rows received of each table, readings partitioned by local delivery month,
    and `root/hourly`, the settlement. New readings recompute the months they touch;
    new extract or catalog rows can move any hour, so they recompute every month. A
    recomputed month is replaced as a whole: its hours are inserted, replaced, or gone
    if they no longer qualify. Each month also holds one row without a
    `delivery_start`, so that a month left without hours is replaced too.

    `market` may hold what `market_hours` gives for the extracts of `tables`, unwindowed,
    so that merges need not derive it again. It is used until new extract rows arrive.
    """

    root: str
    tables: SettlementTables
    params: SettlementParams = SettlementParams(check_series=False)
    market: DataFrame | None = None

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _received(self, name: str) -> DataFrame:
        """All rows of a table so far; readings carry their month."""
        start = getattr(self.tables, name)
        spark = start.sparkSession
        if name in READING_TIMES:
            start = start.limit(0).withColumn("month", F.lit("none"))
        if not _exists(spark, self._path(name)):
            return start
        # The schema is given because a table without rows has no files to take it from.
        rows = spark.read.schema(start.schema).parquet(self._path(name))
        return rows if name in READING_TIMES else start.unionByName(rows)

    def _receive(self, name: str, batch: DataFrame) -> set[str]:
        """Store those readings of a batch that are not stored yet, and return the months of the whole batch.

        Equal rows are published at the same time, so only stored readings from the time
        span of the batch are compared. A batch that is newer than all of them is stored
        as it is, without exchanging a row.
        """
        time, published = READING_TIMES[name], F.unix_micros("published_at")
        month = _reading_month(time, self.params.tz).alias("month")
        spans = batch.groupBy(month).agg(F.min(published), F.max(published)).collect()
        months = {r[0] for r in spans}
        first = min((r[1] for r in spans if r[1] is not None), default=None)
        last = max((r[2] for r in spans if r[2] is not None), default=None)
        published = F.col("published_at")
        in_span = published.isNull()
        if first is not None:
            in_span |= published.between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        known = self._received(name).filter(F.col("month").isin(*months) & in_span)
        fresh = batch.select("*", month)
        if not known.isEmpty():
            fresh = _not_among(fresh, known)
        fresh.write.mode("append").partitionBy("month").parquet(self._path(name))
        return months

    def merge(self, prices: DataFrame | None = None, portfolio: DataFrame | None = None,
              extracts: DataFrame | None = None, price_catalog: DataFrame | None = None,
              portfolio_catalog: DataFrame | None = None) -> list[str]:
        """Merge batches of new raw rows of any input table; rows already received add nothing.

        Returns the recomputed months by their last days.
        """
        spark = self.tables.extracts.sparkSession
        months: set[str] = set()
        for name, batch in (("price_readings", prices), ("portfolio_readings", portfolio)):
            if batch is not None:
                months |= self._receive(name, batch)
        others = {"extracts": extracts, "price_catalog": price_catalog, "portfolio_catalog": portfolio_catalog}
        for name, batch in others.items():
            if batch is not None:
                _not_among(batch.dropDuplicates(), self._received(name)).write.mode("append").parquet(self._path(name))
                for readings in READING_TIMES:
                    months |= {r[0] for r in self._received(readings).select("month").distinct().collect()}
        months.discard("none")
        if months:
            self._settle(spark, sorted(months))
        return sorted(months)

    def correct(self, notices: DataFrame) -> DataFrame:
        """Merge notices that withdraw or correct portfolio readings, and return every stored hour they changed.

        Only the months that the notices name are recomputed. Notices stay in force for
        readings that arrive later but were published before them. Notices already
        received change nothing.
        """
        spark = notices.sparkSession
        month = local_month_end(instant("delivery_datetime"), self.params.tz).cast("string")
        tagged = notices.withColumn("month", month).filter(F.col("month").isNotNull())
        path, fresh = self._path(NOTICES), tagged.dropDuplicates()
        if _exists(spark, path):
            fresh = _not_among(fresh, spark.read.schema(tagged.schema).parquet(path))
        months = sorted(r[0] for r in tagged.select("month").distinct().collect())
        fresh.write.mode("append").partitionBy("month").parquet(path)
        run = uuid.uuid4().hex[:12]
        after_path, changes_path = self._path(f"recomputed/{run}"), self._path(f"changes/{run}")
        self._hours(spark, months).write.parquet(after_path)
        after = spark.read.schema(self._hours(spark, months).schema).parquet(after_path)
        before = self._stored(spark).filter(F.col("month").isin(months)) if _exists(spark, self._path("hourly")) else after.limit(0)
        # Compared before the months are replaced, since the stored table is one of the sides.
        changed_hours(before.drop("month"), after.drop("month")).write.parquet(changes_path)
        self._replace(after, months)
        return spark.read.parquet(changes_path)

    def _settle(self, spark: SparkSession, months: list[str]) -> None:
        """Recompute and replace the given months."""
        self._replace(self._hours(spark, months), months)

    def _hours(self, spark: SparkSession, months: list[str]) -> DataFrame:
        """The hourly settlement of the given months from all rows received.

        An hour depends on readings of that hour alone, which all lie in its month, so
        only the readings of these months are read, and they give hours of no other month.
        """
        received = {name: self._received(name) for name in SettlementTables.__dataclass_fields__}
        for name in READING_TIMES:
            received[name] = received[name].filter(F.col("month").isin(months)).drop("month")
        if _exists(spark, self._path(NOTICES)):
            notices = spark.read.parquet(self._path(NOTICES)).filter(F.col("month").isin(months))
            # Matching notices exchanges the readings, so those of series that settlement ignores are left out first.
            selected = filter_catalog(received["portfolio_catalog"], self.params.portfolio_rules).select("id")
            received["portfolio_readings"] = received["portfolio_readings"].join(selected, "id", "left_semi")
            received["portfolio_readings"] = corrected_readings(received["portfolio_readings"], notices)
        market = None if _exists(spark, self._path("extracts")) else self.market
        hourly = hourly_settlement(SettlementTables(**received), self.params, market)
        month = local_month_end("delivery_start", self.params.tz).cast("string")
        return hourly.withColumn("month", month)

    def _replace(self, hours: DataFrame, months: list[str]) -> None:
        """Put `hours` in place of all stored hours of the given months."""
        if months:
            marks = hours.sparkSession.createDataFrame([(m,) for m in months], "month string")
            _replace_partitions(hours.unionByName(marks, allowMissingColumns=True), self._path("hourly"), "month")

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self._path("hourly")).filter(F.col("delivery_start").isNotNull()).withColumn(
            "month", F.col("month").cast("string"))

    def table(self, spark: SparkSession) -> DataFrame:
        """The stored hourly settlement, without the partition column."""
        return self._stored(spark).drop("month")


def current_revision_upsert(spark: SparkSession, source: str, order: tuple[str, ...] = ("V2", "V0", "V1")) -> DataFrame:
    """Merge the extract files revision by revision in `order`, then every file again, into a fresh store.

    Files arrive out of precedence order; the final table equals the current
    revision over all files, and the repeated merge changes nothing.
    """
    from gridsettle.functions.ids import extract_revision
    from gridsettle.session import new_run_dir
    from gridsettle.sources.tables import EXTRACTS, read_table

    raw = read_table(spark, source, EXTRACTS)
    store = CurrentRevisionStore(new_run_dir(spark, "current-revision"))
    for revision in order:
        store.merge(raw.filter(extract_revision("file_name") == revision))
    store.merge(raw)
    return store.table(spark)


def settlement_upsert(spark: SparkSession, source: str, published_before: str = "2023-07-01 00:00:00+00:00",
                      params: SettlementParams | None = None) -> DataFrame:
    """Load readings published before a cutoff, then merge the rest as one batch, twice.

    The stored table then equals hourly settlement over the whole tables; the
    second merge of the same batch changes nothing.
    """
    from gridsettle.functions.timezones import instant_literal
    from gridsettle.session import new_run_dir

    tables = SettlementTables.load(spark, source)
    cutoff = instant_literal(published_before)
    early = F.col("published_at") < cutoff
    store = SettlementStore(new_run_dir(spark, "settlement"), tables,
                            params or SettlementParams(check_series=False))
    store.merge(tables.price_readings.filter(early), tables.portfolio_readings.filter(early))
    late_prices, late_volumes = tables.price_readings.filter(~early), tables.portfolio_readings.filter(~early)
    store.merge(late_prices, late_volumes)
    store.merge(late_prices, late_volumes)
    return store.table(spark)


def settlement_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Store the hourly settlement, apply all correction notices to it, and return every hour they changed."""
    from gridsettle.session import new_run_dir
    from gridsettle.sources.tables import CORRECTIONS, read_table

    tables = SettlementTables.load(spark, source)
    require_series(tables, SettlementParams())
    store = SettlementStore(new_run_dir(spark, "settlement"), tables)
    store.merge(tables.price_readings, tables.portfolio_readings)
    return store.correct(read_table(spark, source, CORRECTIONS))


# DuckDB statement of the changed hours: settlement of the raw and of the corrected readings, compared.
SETTLEMENT_CORRECTIONS_SQL = f"""
SELECT portfolio_id, balance_zone, delivery_start,
       CASE WHEN b.h IS NULL THEN 'inserted' WHEN a.h IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       b.h.pnl_balancing_portfolio AS pnl_before, a.h.pnl_balancing_portfolio AS pnl_after,
       b.h.odchylka_mnozstvi AS deviation_before, a.h.odchylka_mnozstvi AS deviation_after
FROM (SELECT portfolio_id, balance_zone, delivery_start, h FROM ({duckdb_sql.statement("hourly_settlement")}) h) b
FULL JOIN (SELECT portfolio_id, balance_zone, delivery_start, h FROM ({
    duckdb_sql.with_tables(duckdb_sql.statement("hourly_settlement"), {"portfolio_readings": duckdb_sql.statement("corrected_readings")})
}) h) a USING (portfolio_id, balance_zone, delivery_start)
WHERE a.h IS DISTINCT FROM b.h
"""
