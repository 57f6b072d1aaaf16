"""Price and portfolio readings in one typed long table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.functions.parsing import decimal_comma, instant, nan_to_null
from gridsettle.sources.delimited import read_delimited

READING_COLUMNS = ["family", "id", "delivery_start", "value", "published_at"]


def scan_price_readings(raw: DataFrame) -> DataFrame:
    """Price readings: offset-bearing time text parsed to an instant, NaN values as NULL."""
    return raw.select(
        F.lit("price").alias("family"),
        "id",
        instant("delivery_start").alias("delivery_start"),
        nan_to_null(F.col("value").cast("double")).alias("value"),
        "published_at",
    )


def scan_portfolio_readings(raw: DataFrame) -> DataFrame:
    """Portfolio readings: `delivery_datetime` parsed to an instant, decimal-comma values."""
    return raw.select(
        F.lit("portfolio").alias("family"),
        "id",
        instant("delivery_datetime").alias("delivery_start"),
        decimal_comma("value").alias("value"),
        "published_at",
    )


def scan_series_readings(price_raw: DataFrame, portfolio_raw: DataFrame) -> DataFrame:
    """All readings of both families; nothing is dropped or merged."""
    return scan_price_readings(price_raw).unionByName(scan_portfolio_readings(portfolio_raw))


def usable(readings: DataFrame) -> DataFrame:
    """Readings with a parsed instant and a non-missing value."""
    return readings.filter(F.col("delivery_start").isNotNull() & F.col("value").isNotNull())


def read_price_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw price readings from text: commas between fields, decimal points."""
    rows = read_delimited(spark, path, ["id", "delivery_start", "value", "published_at"])
    return rows.select("id", "delivery_start", F.trim("value").try_cast("double").alias("value"), instant("published_at").alias("published_at"))


def read_portfolio_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw portfolio readings from text: semicolons between fields, decimal commas, which stay text."""
    rows = read_delimited(spark, path, ["id", "delivery_datetime", "value", "published_at"], sep=";")
    return rows.select("id", "delivery_datetime", "value", instant("published_at").alias("published_at"))
