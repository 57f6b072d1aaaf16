"""Operator-level cases: parsing, local time, stamping, revisions, pricing, ids and reshaping."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridsettle.functions.ids import series_id
from gridsettle.functions.parsing import decimal_comma, delivery_day, delivery_day_strict, instant
from gridsettle.functions.pricing import balancing_cost
from gridsettle.functions.timezones import hours_of_local_day, hours_of_local_month, local_hour, local_month_end
from gridsettle.operators.catalog import build_catalog, filter_catalog
from gridsettle.operators.reshape import pivot_max, unpivot_measures
from gridsettle.operators.revisions import align_revisions, current_revision
from gridsettle.operators.timeline import hourly_index, hourly_index_keyed, line_positions, retention_window
from gridsettle.sources.extracts import scan_revision_extracts


def test_decimal_comma(spark):
    cases = {" 1,5": 1.5, "NaN": None, "na": None, "NULL": None, "": None, None: None, "-12,345": -12.345,
             "1,2,3": None, "abc": None, "1e5": None, "Infinity": None, "+,5": 0.5, "007": 7.0, "1-2": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["x"] for r in df.select("v", decimal_comma("v").alias("x")).collect()}
    assert got == cases


def test_instant_parsing_ignores_session_zone(spark):
    texts = ["2023-10-29 02:00:00+02:00", "2023-10-29 02:00:00+01:00", "2023-10-29 01:00:00", "bad",
             "2023-10-29T01:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [r[0] for r in df.select(F.unix_seconds(instant("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1698537600, 1698541200, 1698541200, None, None, None]


def test_delivery_day_padding(spark):
    df = spark.createDataFrame([("1.1.2023",), ("01.01.2023",), ("32.01.2023",)], "d string")
    assert [r[0] for r in df.select(delivery_day("d")).collect()] == [date(2023, 1, 1), date(2023, 1, 1), None]
    with pytest.raises(Exception, match="does not parse"):
        df.select(delivery_day_strict("d")).collect()


def test_local_calendar(spark):
    df = spark.createDataFrame([(datetime(2023, 1, 31, 23, 0),), (datetime(2023, 10, 29, 0, 0),),
                                (datetime(2023, 10, 29, 1, 0),)], "ts timestamp")
    got = df.select(local_month_end("ts").alias("m"), local_hour("ts").alias("h")).collect()
    assert [(r["m"], r["h"]) for r in got] == [(date(2023, 2, 28), 0), (date(2023, 10, 31), 2),
                                                (date(2023, 10, 31), 2)]
    days = spark.createDataFrame([(date(2023, 3, 26),), (date(2023, 10, 29),), (date(2023, 5, 1),)], "d date")
    assert [r[0] for r in days.select(hours_of_local_day("d")).collect()] == [23, 25, 24]
    months = spark.createDataFrame([(date(2023, 3, 31),), (date(2023, 10, 31),), (date(2024, 2, 29),)], "m date")
    assert [r[0] for r in months.select(hours_of_local_month("m")).collect()] == [743, 745, 696]


def test_two_price_rule(spark):
    rows = [(2.0, 10.0), (-2.0, -10.0), (2.0, -10.0), (2.0, 0.0), (0.0, 10.0), (-1.0, 5.0)]
    df = spark.createDataFrame(rows, "q double, s double")
    got = [r[0] for r in df.select(balancing_cost("q", "s", F.lit(100.0), F.lit(40.0))).collect()]
    assert got == [200.0, -200.0, 80.0, 80.0, 0.0, -40.0]
    assert all(str(v) != "-0.0" for v in got)


def test_series_ids_of_market_catalog(spark):
    df = spark.createDataFrame([(t,) for t in ["V0", "V1", "V2", "current"]], "type string").select(
        F.lit("system_imbalance").alias("name"), F.lit("OTE").alias("balance_zone"), F.lit("OTE").alias("subzone"),
        F.lit(None).cast("string").alias("class"), "type", F.lit("OTE").alias("source"), F.lit("H").alias("granularity"))
    got = {r["type"]: r["id"] for r in df.select("type", series_id().alias("id")).collect()}
    assert got == {
        "V0": "dc405ded0551d79cb13664f0dbd7f81c",
        "V1": "92451d43827e4c63d2268edcb71b3be1",
        "V2": "ed6742398b8961cb0b455a19876ecb2e",
        "current": "6cbb88b61d4c5adab2296f616dd00bc1",
    }


def _extract(spark, rows):
    """Raw extract rows (file, line, day text, hour, value text); made up for the test."""
    schema = "file_name string, line_no int, den string, hodina int, systemova_odchylka_mwh string, export_note string"
    return scan_revision_extracts(spark.createDataFrame([(*r, None) for r in rows], schema))


def test_clock_change_stamping(spark):
    spring = [("sysimb_t_v0.csv", i, "26.03.2023", i, "1,0") for i in range(1, 24)]
    autumn = [("sysimb_t_v1.csv", i, "29.10.2023", i, "1,0") for i in range(1, 26)]
    typed = _extract(spark, spring + autumn)
    for stamp in (hourly_index, hourly_index_keyed):
        got = {(r["file_name"], r["line_no"]): r["delivery_start"] for r in stamp(typed).collect()}
        assert got[("sysimb_t_v0.csv", 2)] == datetime(2023, 3, 26, 0, 0)
        assert got[("sysimb_t_v0.csv", 3)] == datetime(2023, 3, 26, 1, 0)
        assert got[("sysimb_t_v0.csv", 23)] == datetime(2023, 3, 26, 21, 0)
        assert got[("sysimb_t_v1.csv", 3)] == datetime(2023, 10, 29, 0, 0)
        assert got[("sysimb_t_v1.csv", 4)] == datetime(2023, 10, 29, 1, 0)
        assert got[("sysimb_t_v1.csv", 25)] == datetime(2023, 10, 29, 22, 0)


def test_gap_shifts_positional_but_not_keyed(spark):
    typed = _extract(spark, [("sysimb_t_v0.csv", 1, "01.05.2023", 1, "1"), ("sysimb_t_v0.csv", 2, "01.05.2023", 2, "2"),
                             ("sysimb_t_v0.csv", 3, "01.05.2023", 4, "3")])
    pos = [r["delivery_start"].hour for r in hourly_index(typed).orderBy("line_no").collect()]
    key = [r["delivery_start"].hour for r in hourly_index_keyed(typed).orderBy("line_no").collect()]
    assert pos == [22, 23, 0] and key == [22, 23, 1]


def test_positions_across_blocks_match_a_plain_rank(spark):
    rows = [("sysimb_a_v0.csv", n, "01.05.2023", 1, "1") for n in [5, 1, 9, 3, 7, 11, 2, 10, 8]]
    rows += [("sysimb_b_v0.csv", n, "02.05.2023", 1, "1") for n in [4, 2, 6]]
    rows.append(("sysimb_a_v0.csv", 7, "01.05.2023", 1, "1"))  # a copy of a line
    got = line_positions(_extract(spark, rows), block=3).select("file_name", "line_no", "position", "first_day")
    got = sorted(tuple(r) for r in got.collect())
    expected = []
    for f, lines, first in (("sysimb_a_v0.csv", sorted({5, 1, 9, 3, 7, 11, 2, 10, 8}), date(2023, 5, 1)),
                            ("sysimb_b_v0.csv", [2, 4, 6], date(2023, 5, 2))):
        expected += [(f, n, i, first) for i, n in enumerate(lines)]
    assert got == sorted(expected)


def test_revision_precedence(spark):
    # instant: (v0, v1, v2) as in the hand-worked revision table; None is no row, nan a NaN text
    cells = {1: ("1", "2", "3"), 2: ("1", "2", None), 3: ("1", None, None), 4: (None, None, "3"),
             5: ("1", "2", "0"), 6: ("1", "2", "NaN"), 7: ("", "", "")}
    rows = []
    for h, values in cells.items():
        for rev, v in zip(["V0", "V1", "V2"], values):
            if v is not None:
                rows.append(("ZN_T", rev, datetime(2023, 5, 1, h), v))
    df = spark.createDataFrame(rows, "balance_zone string, revision string, delivery_start timestamp, t string")
    stamped = df.select("balance_zone", "revision", "delivery_start", decimal_comma("t").alias("value"))
    got = {r["delivery_start"].hour: r["system_imbalance"] for r in current_revision(stamped).collect()}
    assert got == {1: 3.0, 2: 2.0, 3: 1.0, 4: 3.0, 5: 0.0, 6: 2.0}
    matrix = {r["delivery_start"].hour: r["current"] for r in align_revisions(stamped).collect()}
    assert matrix[7] is None and {h: v for h, v in matrix.items() if v is not None} == got


def test_build_catalog_depends_only_on_file_names(spark):
    typed = spark.createDataFrame([("sysimb_north_v0.csv",), ("sysimb_north_v2.csv",), ("other.csv",)],
                                  "file_name string")
    rows = {(r["balance_zone"], r["type"]) for r in build_catalog(typed).collect()}
    assert rows == {("ZN_NORTH", "V0"), ("ZN_NORTH", "V2"), ("ZN_NORTH", "current")}


def test_filter_catalog_rules(spark):
    df = spark.createDataFrame([("a", "EE"), ("b", "ee"), ("c", None)], "id string, commodity string")
    assert [r.id for r in filter_catalog(df, {"commodity": ["EE"]}).collect()] == ["a"]
    assert filter_catalog(df, {}).count() == 3
    assert filter_catalog(df, {"commodity": []}).count() == 0


def test_unpivot_then_pivot_restores_values(spark):
    wide = spark.createDataFrame([(1, 1.0, None), (2, 2.0, 3.0)], "k int, a double, b double")
    long = unpivot_measures(wide, ["k"], ["a", "b"], "name", "value")
    assert long.count() == 3
    back = pivot_max(long, ["k"], ["a", "b"]).orderBy("k").collect()
    assert [tuple(r) for r in back] == [(1, 1.0, None), (2, 2.0, 3.0)]


def test_retention_window_bounds(spark):
    df = spark.createDataFrame([(datetime(2022, 12, 31, 23, 0),), (datetime(2022, 12, 31, 22, 0),),
                                (datetime(2024, 4, 13, 10, 0),), (datetime(2024, 4, 13, 11, 0),), (None,)],
                               "delivery_start timestamp")
    kept = [r[0] for r in retention_window(df, "2024-04-13 12:00:00+02:00").orderBy("delivery_start").collect()]
    assert kept == [datetime(2022, 12, 31, 23, 0), datetime(2024, 4, 13, 10, 0)]


def test_deviation_attribution_adds_up(spark):
    from gridsettle.operators.reports import deviation_attribution

    rows = [(1, "ZN_T", date(2023, 1, 31), 100.0, 10.0, 10.0), (1, "ZN_T", date(2023, 2, 28), 180.0, 12.0, 15.0),
            (1, "ZN_T", date(2023, 3, 31), 0.0, 0.0, None), (2, "ZN_T", date(2023, 1, 31), -5.0, 1.0, -5.0)]
    df = spark.createDataFrame(rows, "portfolio_id long, balance_zone string, month_end date, pnl double, "
                                     "volume double, unit_cost double")
    got = {(r["portfolio_id"], r["month_end"]): r for r in deviation_attribution(df).collect()}
    feb = got[(1, date(2023, 2, 28))]
    assert (feb["change"], feb["volume_effect"], feb["price_effect"]) == (80.0, 20.0, 60.0)
    assert feb["volume_effect"] + feb["price_effect"] == feb["change"]
    assert got[(1, date(2023, 1, 31))]["change"] is None and got[(2, date(2023, 1, 31))]["previous_pnl"] is None
    assert got[(1, date(2023, 3, 31))]["price_effect"] is None
