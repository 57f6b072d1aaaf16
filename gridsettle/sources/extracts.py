"""Raw system imbalance extracts: one row per file line, typed by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsettle.functions.ids import extract_revision, extract_zone
from gridsettle.functions.parsing import decimal_comma, delivery_day, delivery_day_strict
from gridsettle.sources.delimited import read_delimited

VALUE_COLUMN = "systemova_odchylka_mwh"


def scan_revision_extracts(raw: DataFrame, measure: str = VALUE_COLUMN, strict: bool = True,
                           measures: list[str] | None = None) -> DataFrame:
    """Typed extract rows: file_name, line_no, balance_zone, revision, day, hour, value.

    Zone and revision come from the file name; the day parses as day.month.year
    with or without zero padding (a text that does not parse fails the job when
    `strict`); the value is read with a decimal comma and missing texts become
    NULL. Every input row gives one output row. With `measures`, each listed
    column is parsed into a column of its own name instead of `value`.
    """
    day = delivery_day_strict("den") if strict else delivery_day("den")
    return raw.select(
        "file_name",
        "line_no",
        extract_zone("file_name").alias("balance_zone"),
        extract_revision("file_name").alias("revision"),
        day.alias("day"),
        F.col("hodina").cast("int").alias("hour"),
        *([decimal_comma(m).alias(m) for m in measures] if measures else [decimal_comma(measure).alias("value")]),
    )


def read_revision_files(spark: SparkSession, path: str, measure: str = VALUE_COLUMN) -> DataFrame:
    """Raw extract rows of all revision files below `path`, semicolon separated, in the order of their lines.

    A file may be one text file or a folder of that name with the parts of it. Columns
    are found by header name.
    """
    rows = read_delimited(spark, path, ["den", "hodina", measure], sep=";")
    part = F.coalesce(F.regexp_extract("path", r"/part-([0-9]+)[^/]*$", 1).try_cast("long"), F.lit(0))
    return rows.select(
        F.regexp_extract("path", r"([^/=]+[.]csv)(/part-[^/]*)?$", 1).alias("file_name"),
        (F.shiftleft(part, 40) + F.col("line_no")).alias("line_no"),
        "den",
        F.col("hodina").try_cast("int").alias("hodina"),
        measure,
    )
