"""Structured Streaming jobs that keep stored settlement tables current as readings arrive.

Readings arrive as Parquet files in landing folders. Each stream reads them with
the file source, whose offsets live in the query checkpoint, so after a stop or
a lost driver the query resumes where it left off and never processes a file
twice. Each micro-batch is merged into a key-merged store (see
`gridsettle.plans.upsert`); the merge is idempotent, so a batch replayed after a
failure leaves the same rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridsettle.functions.parsing import instant
from gridsettle.plans.settlement import SettlementParams, market_hours
from gridsettle.plans.upsert import CurrentRevisionStore, SettlementStore
from gridsettle.sources.tables import SettlementTables

PRICE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("delivery_start", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])
PORTFOLIO_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("delivery_datetime", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])
EXTRACT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("den", T.StringType()),
    T.StructField("hodina", T.IntegerType()),
    T.StructField("systemova_odchylka_mwh", T.StringType()),
    T.StructField("export_note", T.StringType()),
])


def reading_stream(spark: SparkSession, price_dir: str, portfolio_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Price and portfolio readings from their landing folders as one stream.

    Rows keep their family and raw text; `files_per_batch` bounds each
    micro-batch so that files are taken in arrival order.
    """
    def source(path: str, schema: T.StructType) -> DataFrame:
        return (spark.readStream.format("parquet").schema(schema).option("maxFilesPerTrigger", files_per_batch)
                .load(path))

    prices = source(price_dir, PRICE_SCHEMA).select(
        F.lit("price").alias("family"), "id", F.col("delivery_start").alias("time_text"),
        F.col("value").alias("price_value"), F.lit(None).cast("string").alias("volume_text"), "published_at",
    )
    volumes = source(portfolio_dir, PORTFOLIO_SCHEMA).select(
        F.lit("portfolio").alias("family"), "id", F.col("delivery_datetime").alias("time_text"),
        F.lit(None).cast("double").alias("price_value"), F.col("value").alias("volume_text"), "published_at",
    )
    return prices.unionByName(volumes)


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    prices = batch.filter(F.col("family") == "price").select(
        "id", F.col("time_text").alias("delivery_start"), F.col("price_value").alias("value"), "published_at")
    volumes = batch.filter(F.col("family") == "portfolio").select(
        "id", F.col("time_text").alias("delivery_datetime"), F.col("volume_text").alias("value"), "published_at")
    return prices, volumes


@dataclass(frozen=True)
class SettlementStream:
    """Streaming hourly settlement over static catalogs and extracts.

    `store_root` holds the stored tables, `checkpoint` the stream progress;
    both belong in the shared folder. With `late_after_days`, readings
    published more than that many days after their delivery hour are set aside
    in `store_root/late_readings` and left out of the settlement.
    """

    tables: SettlementTables
    store_root: str
    checkpoint: str
    params: SettlementParams = SettlementParams(check_series=False)
    late_after_days: int | None = None

    @property
    def store(self) -> SettlementStore:
        return SettlementStore(self.store_root, self.tables, self.params)

    @property
    def late_path(self) -> str:
        return f"{self.store_root}/late_readings"

    def _with_market(self) -> SettlementStore:
        """The store with the market hours of the static extracts, derived once for all batches."""
        spark, path = self.tables.extracts.sparkSession, f"{self.store_root}/market/{uuid.uuid4().hex[:12]}"
        market_hours(self.tables, self.params, window=False).write.parquet(path)
        return replace(self.store, market=spark.read.parquet(path))

    def _merge_batch(self, store: SettlementStore, batch: DataFrame, batch_id: int) -> None:
        if self.late_after_days is not None:
            due = instant("time_text") + F.make_dt_interval(days=F.lit(self.late_after_days))
            is_late = F.coalesce(F.col("published_at") > due, F.lit(False))
            late = batch.filter(is_late).withColumn("batch_id", F.lit(batch_id))
            late.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
                self.late_path)
            batch = batch.filter(~is_late)
        prices, volumes = _split(batch)
        store.merge(prices, volumes)

    def start(self, price_dir: str, portfolio_dir: str, available_now: bool = True,
              files_per_batch: int = 1) -> StreamingQuery:
        """Start the stream; with `available_now` it stops once every landed file is merged."""
        spark = self.tables.extracts.sparkSession
        writer = (reading_stream(spark, price_dir, portfolio_dir, files_per_batch).writeStream
                  .foreachBatch(partial(self._merge_batch, self._with_market())).option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def table(self, spark: SparkSession) -> DataFrame:
        return self.store.table(spark)

    def late_readings(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.late_path)


@dataclass(frozen=True)
class CurrentRevisionStream:
    """Streaming current system imbalance from extract rows landing in any order of files and lines."""

    store_root: str
    checkpoint: str

    @property
    def store(self) -> CurrentRevisionStore:
        return CurrentRevisionStore(self.store_root)

    def start(self, spark: SparkSession, landing_dir: str, available_now: bool = True,
              files_per_batch: int = 1) -> StreamingQuery:
        rows = (spark.readStream.format("parquet").schema(EXTRACT_SCHEMA)
                .option("maxFilesPerTrigger", files_per_batch).load(landing_dir))
        writer = rows.writeStream.foreachBatch(lambda batch, _id: self.store.merge(batch)).option(
            "checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def table(self, spark: SparkSession) -> DataFrame:
        return self.store.table(spark)
