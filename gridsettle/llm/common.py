"""Expressions and storage that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsettle.session import new_run_dir

# Runs of the white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most `rows` rows at a time to Python workers, in jobs that run inside the `with` block."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` below the shared folder and continue from the written table.

    Later steps reread it instead of repeating the work behind it, also after the
    loss of an executor.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, keys: list[str], bucket: str, order: list[str], amount: str, name: str) -> DataFrame:
    """Add `name`: the sum of `amount` up to and including each row, per `keys`, by (bucket, order).

    Rows are summed inside buckets, and each bucket starts from the totals of the
    buckets before it. So a key that holds most rows is still spread over as many
    tasks as it has buckets. `df` is read twice and should be a stored table.
    Null keys form a key of their own.
    """
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys], F.col(bucket).alias("_bucket"))
        .agg(F.sum(amount).alias("_total"))
        .select("*", *[F.col(f"_{k}").alias(k) for k in keys])
        .withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0)))
        .drop(*keys, "_total")
    )
    inside = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    match = F.col(bucket) == F.col("_bucket")
    for k in keys:
        match &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (
        df.withColumn(name, F.sum(amount).over(inside))
        .join(starts, match)
        .withColumn(name, F.col(name) + F.col("_start"))
        .drop("_bucket", "_start", *[f"_{k}" for k in keys])
    )


# Type of `row_key`.
ROW_KEY = "struct<first:long,second:long>"


def row_key(documents: DataFrame) -> Column:
    """Identifies a row of `documents` by 128 bits hashed from all its columns; only repeated rows share it."""
    return F.struct(F.xxhash64(*documents.columns).alias("first"), F.xxhash64(F.lit(1), *documents.columns).alias("second"))


def decided(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each different row of `documents`, as column `document`, to its row of `decisions` (row_key unique).

    Rows without a decision go, and of repeated rows one stays.
    """
    whole = documents.select(F.struct("*").alias("document"), row_key(documents).alias("row_key"))
    first = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return whole.join(decisions, "row_key").withColumn("_copy", first).where("_copy = 1").drop("_copy")
