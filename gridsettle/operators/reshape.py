"""Long-to-wide and wide-to-long reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_max(long: DataFrame, keys: list[str], names: list[str], name_col: str = "name",
              value_col: str = "value", aliases: dict[str, str] | None = None) -> DataFrame:
    """One row per key with a column per series name, repeats resolved to their maximum.

    Written as conditional aggregation so it takes a single shuffle with map-side
    partial aggregation; the value list is explicit, so the schema is fixed.
    NULL values never win; keys whose values are all NULL give no row. That
    test runs on the aggregated rows, so the value expression is evaluated once
    per input row.
    """
    aliases = aliases or {}
    present = long.filter(F.col(name_col).isin(names))
    outs = [aliases.get(n, n) for n in names]
    cols = [F.max(F.when(F.col(name_col) == n, F.col(value_col))).alias(o) for n, o in zip(names, outs)]
    return present.groupBy(*keys).agg(*cols).filter(F.coalesce(*[F.col(o) for o in outs]).isNotNull())


def unpivot_measures(wide: DataFrame, ids: list[str], measures: list[str], name_col: str = "source_id",
                     value_col: str = "value") -> DataFrame:
    """One row per id row and measure whose value is not NULL; pivoting back restores the table."""
    return wide.unpivot(ids, measures, name_col, value_col).filter(F.col(value_col).isNotNull())
