"""Series catalogs: the market catalog built from extract files, selections and id joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsettle.config import MARKET_SERIES, MEASURES, PORTFOLIO_SELECTION, PRICE_SELECTION
from gridsettle.functions.ids import extract_revision, extract_zone, series_id
from gridsettle.functions.parsing import instant
from gridsettle.sources.extracts import VALUE_COLUMN

CATALOG_COLUMNS = ["id", "source_id", "name", "balance_zone", "subzone", "class", "type", "source", "unit",
                   "granularity"]


class UnknownMeasureError(ValueError):
    """A measure has no registered series name and unit."""


def measure_metadata(measure: str) -> tuple[str, str]:
    """Series name and unit of an extract column."""
    if measure not in MEASURES:
        raise UnknownMeasureError(f"no series name and unit are registered for the measure {measure!r}")
    return MEASURES[measure]


def _market_attributes(measure: str) -> dict[str, Column]:
    """Attributes of a market series, from its measure and the columns balance_zone and type."""
    name, unit = measure_metadata(measure)
    constant = {k: F.lit(v) for k, v in {**MARKET_SERIES, "source_id": measure, "name": name, "unit": unit}.items()}
    return constant | {c: F.col(c) for c in ("balance_zone", "type")} | {"subzone": F.col("balance_zone")}


def market_series_id(measure: str = VALUE_COLUMN) -> Column:
    """The id of the market series of a row's balance_zone and type."""
    return series_id(_market_attributes(measure))


def market_catalog(zone_types: DataFrame, measure: str = VALUE_COLUMN) -> DataFrame:
    """Catalog rows of the series of one measure for (balance_zone, type) pairs."""
    attributes = _market_attributes(measure) | {"id": market_series_id(measure)}
    return zone_types.select(*[attributes[c].alias(c) for c in CATALOG_COLUMNS])


def build_catalog(extracts: DataFrame) -> DataFrame:
    """One catalog row per zone and revision present as a file, plus `current` per zone.

    Rows depend only on which file names exist, never on file contents.
    """
    files = extracts.select("file_name").distinct()
    revisions = files.select(
        extract_zone("file_name").alias("balance_zone"), extract_revision("file_name").alias("type")
    ).filter(F.col("balance_zone").isNotNull())
    current = revisions.select("balance_zone", F.lit("current").alias("type"))
    return market_catalog(revisions.unionByName(current).distinct())


def selection(rules: dict[str, list[str]]) -> Column:
    """AND of one exact, case-sensitive IN list per column.

    An empty dict keeps every row, an empty list keeps none, and NULL never matches.
    """
    conds = [F.coalesce(F.col(c).isin(list(vs)), F.lit(False)) if vs else F.lit(False) for c, vs in rules.items()]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def filter_catalog(catalog: DataFrame, rules: dict[str, list[str]]) -> DataFrame:
    """Catalog rows kept by the selection `rules`."""
    return catalog.filter(selection(rules))


def selected_series(price_catalog: DataFrame, portfolio_catalog: DataFrame,
                    price_rules: dict[str, list[str]] | None = None,
                    portfolio_rules: dict[str, list[str]] | None = None) -> DataFrame:
    """The price and portfolio series that settlement uses, in one table."""
    prices = filter_catalog(price_catalog, PRICE_SELECTION if price_rules is None else price_rules).select(
        F.lit("price").alias("family"), "id", "name", F.lit(None).cast("string").alias("type"), "balance_zone",
        F.lit(None).cast("bigint").alias("portfolio_id"),
    )
    portfolios = filter_catalog(
        portfolio_catalog, PORTFOLIO_SELECTION if portfolio_rules is None else portfolio_rules
    ).select(
        F.lit("portfolio").alias("family"), "id", "name", "type", "balance_zone",
        F.col("portfolio_id").cast("bigint").alias("portfolio_id"),
    )
    return prices.unionByName(portfolios)


def attach_catalog(readings: DataFrame, catalog: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join catalog `columns` onto readings by id.

    No join hint: the planner broadcasts the catalog while its estimated size is
    below `spark.sql.autoBroadcastJoinThreshold` and falls back to a
    sort-merge join beyond it, so a catalog that grows with the portfolio
    count never overloads the driver.
    """
    return readings.join(catalog.select("id", *columns), "id", how)


def resolve_series(portfolio_readings: DataFrame, portfolio_catalog: DataFrame,
                   rules: dict[str, list[str]] | None = None) -> DataFrame:
    """Typed portfolio readings of selected series with their catalog attributes.

    Readings of other or unknown ids drop out; repeats and missing values stay.
    """
    kept = filter_catalog(portfolio_catalog, PORTFOLIO_SELECTION if rules is None else rules)
    joined = attach_catalog(portfolio_readings, kept.withColumn("portfolio_id", F.col("portfolio_id").cast("bigint")),
                            ["portfolio_id", "name", "type", "balance_zone"])
    return joined.select("id", "portfolio_id", "name", "type", "balance_zone", "delivery_start", "value",
                         "published_at")


def join_then_parse(raw: DataFrame, catalog: DataFrame, columns: list[str], time_col: str,
                    value: Column) -> DataFrame:
    """Join raw readings to the selected catalog rows, then parse time and value.

    The catalog keeps a fraction of the series, so parsing after the join
    saves most of the per-row text work. The parse is guarded by a catalog
    column, which keeps Catalyst from pushing it back below the join as an
    inferred not-null filter.
    """
    joined = raw.join(catalog.select("id", *columns), "id", "inner")
    selected = F.col(columns[0]).isNotNull()
    return joined.select(
        "id", *columns,
        F.when(selected, instant(time_col)).alias("delivery_start"),
        F.when(selected, value).alias("value"),
        "published_at",
    )
