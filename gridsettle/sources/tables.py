"""Input tables of the settlement jobs, stored as Parquet in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

EXTRACTS = "imbalance_extracts"
PRICE_CATALOG = "price_catalog"
PRICE_READINGS = "price_readings"
PORTFOLIO_CATALOG = "portfolio_catalog"
PORTFOLIO_READINGS = "portfolio_readings"
CORRECTIONS = "reading_corrections"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SettlementTables:
    """The five raw tables that settlement reads, as lazy DataFrames."""

    extracts: DataFrame
    price_catalog: DataFrame
    price_readings: DataFrame
    portfolio_catalog: DataFrame
    portfolio_readings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SettlementTables":
        return cls(
            extracts=read_table(spark, folder, EXTRACTS),
            price_catalog=read_table(spark, folder, PRICE_CATALOG),
            price_readings=read_table(spark, folder, PRICE_READINGS),
            portfolio_catalog=read_table(spark, folder, PORTFOLIO_CATALOG),
            portfolio_readings=read_table(spark, folder, PORTFOLIO_READINGS),
        )

    def replace(self, **changes: DataFrame) -> "SettlementTables":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(changes)
        return SettlementTables(**values)
