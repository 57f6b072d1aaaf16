"""Hand-worked settlement of six hours, with decoy series that a missed filter would let win.

All series, ids and values are made up for the test.
"""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import types as T

from gridsettle.operators.reports import monthly_pnl
from gridsettle.plans.settlement import MissingSeriesError, SettlementParams, hourly_settlement
from gridsettle.sources.tables import SettlementTables

AS_OF = "2023-12-31 23:00:00+01:00"
PUBLISHED = datetime(2023, 6, 1, tzinfo=timezone.utc)

# Local delivery hours of the case, with their offsets.
HOURS = {
    1: "2023-01-31 22:00:00+01:00",
    2: "2023-01-31 23:00:00+01:00",
    3: "2023-02-01 00:00:00+01:00",
    4: "2023-02-01 01:00:00+01:00",
    5: "2023-02-01 02:00:00+01:00",
    6: "2023-04-01 00:00:00+02:00",
}
SYSTEM = {1: 10.0, 2: -10.0, 3: 0.0, 4: 10.0, 5: 10.0, 6: 10.0}
PRICES = {  # hour: (imbalance, counter_imbalance), None where there is no reading
    1: (100.0, 40.0), 2: (100.0, 40.0), 3: (100.0, 40.0), 4: (-50.0, None), 5: (None, None), 6: (100.0, 40.0),
}
# hour: {series name: [readings]}
VOLUMES = {
    1: {"vspot_b2b": [5], "spotreba_a+b+ztraty": [3], "vspot_b2c": [2], "spotreba_c": [3], "vspot_b2b_prod": [4],
        "vyroba_a+b+c": [4], "kladna_odchylka_mnozstvi": [2], "zaporna_odchylka_mnozstvi": [1]},
    2: {"vspot_b2b": [5], "spotreba_a+b+ztraty": [3], "vspot_b2c": [2], "spotreba_c": [3], "vspot_b2b_prod": [4],
        "vyroba_a+b+c": [3.5], "kladna_odchylka_mnozstvi": [3], "zaporna_odchylka_mnozstvi": [2]},
    3: {"vspot_b2b": [5], "spotreba_a+b+ztraty": [3], "vspot_b2c": [2], "spotreba_c": [3], "vspot_b2b_prod": [4],
        "vyroba_a+b+c": [4], "kladna_odchylka_mnozstvi": [2], "zaporna_odchylka_mnozstvi": [1]},
    4: {"vspot_b2b": [5], "vspot_b2c": [2], "spotreba_c": [3], "vspot_b2b_prod": [4],
        "vyroba_a+b+c": [4], "kladna_odchylka_mnozstvi": [2], "zaporna_odchylka_mnozstvi": [1]},
    5: {"vspot_b2b": [5], "spotreba_a+b+ztraty": [3], "vspot_b2c": [2], "spotreba_c": [3], "vspot_b2b_prod": [4],
        "vyroba_a+b+c": [4], "kladna_odchylka_mnozstvi": [2], "zaporna_odchylka_mnozstvi": [1]},
    6: {"vspot_b2b": [5, 7], "spotreba_a+b+ztraty": [3], "vspot_b2c": [2], "spotreba_c": [3], "vspot_b2b_prod": [4],
        "vyroba_a+b+c": [4], "kladna_odchylka_mnozstvi": [2], "zaporna_odchylka_mnozstvi": [1, 3]},
}

PRICE_CATALOG = T.StructType([T.StructField(c, T.StringType()) for c in [
    "id", "source_id", "name", "balance_zone", "source", "timestamp", "id_side", "commodity", "product_type",
    "tenor", "currency"]])
PORTFOLIO_CATALOG = T.StructType([T.StructField(c, T.StringType()) for c in [
    "id", "source_id", "name", "commodity", "balance_zone", "distribution_zone", "type", "timestamp", "granularity",
    "unit"]] + [T.StructField("portfolio_id", T.LongType())])
PRICE_READINGS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("delivery_start", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("published_at", T.TimestampType())])
PORTFOLIO_READINGS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("delivery_datetime", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("published_at", T.TimestampType())])
EXTRACTS = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("den", T.StringType()), T.StructField("hodina", T.IntegerType()),
    T.StructField("systemova_odchylka_mwh", T.StringType()), T.StructField("export_note", T.StringType())])


def _comma(v: float) -> str:
    return repr(float(v)).replace(".", ",")


@pytest.fixture(scope="module")
def case(spark):
    ts = "2024-04-12 03:50:22+02:00"
    price_cat = [
        ("p_imb", "s1", "imbalance", "ZN_T", "MKT", ts, None, "EE", "settlement", "hour", "CZK"),
        ("p_cnt", "s2", "counter_imbalance", "ZN_T", "MKT", ts, None, "EE", "settlement", "hour", "CZK"),
        ("p_gas", "s3", "imbalance", "ZN_T", "MKT", ts, None, "ZP", "settlement", "hour", "CZK"),
        ("p_old", "s4", "imbalance_V0", "ZN_T", "MKT", ts, None, "EE", "settlement", "hour", "CZK"),
    ]
    price_rows = []
    for h, (imb, cnt) in PRICES.items():
        if imb is not None:
            price_rows.append(("p_imb", HOURS[h], imb, PUBLISHED))
        if cnt is not None:
            price_rows.append(("p_cnt", HOURS[h], cnt, PUBLISHED))
        price_rows += [("p_gas", HOURS[h], 9999.0, PUBLISHED), ("p_old", HOURS[h], 9999.0, PUBLISHED),
                       ("p_unknown", HOURS[h], 9999.0, PUBLISHED)]
    price_rows.append(("p_imb", HOURS[1], float("nan"), PUBLISHED))
    names = sorted({n for v in VOLUMES.values() for n in v})
    type_of = {n: "prediction" if n.startswith("vspot") else "Aktualni" for n in names}
    portfolio_cat = [(f"v_{n}", f"src_{n}", n, "EE", "ZN_T", None, type_of[n], ts, "hour", "mwh", 7) for n in names]
    portfolio_cat += [(f"old_{n}", f"old_{n}", n, "EE", "ZN_T", None, "V0", ts, "hour", "mwh", 7) for n in names]
    volume_rows = []
    for h, series in VOLUMES.items():
        for name, values in series.items():
            volume_rows += [(f"v_{name}", HOURS[h], _comma(v), PUBLISHED) for v in values]
            volume_rows.append((f"old_{name}", HOURS[h], "999,0", PUBLISHED))
        volume_rows.append(("v_vspot_b2b", HOURS[h], "NaN", PUBLISHED))
    tables = SettlementTables(
        extracts=spark.createDataFrame([], EXTRACTS),
        price_catalog=spark.createDataFrame(price_cat, PRICE_CATALOG),
        price_readings=spark.createDataFrame(price_rows, PRICE_READINGS),
        portfolio_catalog=spark.createDataFrame(portfolio_cat, PORTFOLIO_CATALOG),
        portfolio_readings=spark.createDataFrame(volume_rows, PORTFOLIO_READINGS),
    )
    market = spark.createDataFrame(
        [("ZN_T", datetime.fromisoformat(HOURS[h]).astimezone(timezone.utc).replace(tzinfo=None), SYSTEM[h])
         for h in HOURS],
        "balance_zone string, delivery_start timestamp, system_imbalance double",
    )
    return tables, market


def _by_hour(rows):
    back = {datetime.fromisoformat(v).astimezone(timezone.utc).replace(tzinfo=None): k for k, v in HOURS.items()}
    return {back[r["delivery_start"]]: r for r in rows}


def test_hourly_pnl(spark, case):
    tables, market = case
    hourly = hourly_settlement(tables, SettlementParams(as_of=AS_OF), market)
    got = _by_hour(hourly.collect())
    expected = {  # b2b, b2c, prod, portfolio, net deviation
        1: (200, -40, 0, 160, 1), 2: (80, -100, 20, -80, 1), 3: (80, -40, 0, 40, 1),
        4: (-250, 0, 0, -100, 1), 6: (400, -40, 0, 80, -1),
    }
    assert sorted(got) == sorted(expected)
    for h, (b2b, b2c, prod, portfolio, net) in expected.items():
        r = got[h]
        assert (r["pnl_balancing_b2b"], r["pnl_balancing_b2c"], r["pnl_balancing_prod"],
                r["pnl_balancing_portfolio"], r["odchylka_mnozstvi"]) == (b2b, b2c, prod, portfolio, net)
    assert got[6]["zaporna_odchylka_mnozstvi"] == -3
    assert got[4]["counter_imbalance"] == 0 and got[4]["metering_b2b"] == 0


def test_monthly_pnl_with_empty_month(spark, case):
    tables, market = case
    monthly = monthly_pnl(hourly_settlement(tables, SettlementParams(as_of=AS_OF), market))
    got = {r["month_end"]: (r["pnl_balancing_b2b"], r["pnl_balancing_b2c"], r["pnl_balancing_prod"],
                            r["pnl_balancing_portfolio"]) for r in monthly.collect()}
    assert got == {
        date(2023, 1, 31): (280, -140, 20, 80),
        date(2023, 2, 28): (-170, -40, 0, -60),
        date(2023, 3, 31): (0, 0, 0, 0),
        date(2023, 4, 30): (400, -40, 0, 80),
    }


def test_no_negative_zero(spark, case):
    tables, market = case
    rows = hourly_settlement(tables, SettlementParams(as_of=AS_OF), market).collect()
    for r in rows:
        for v in r.asDict().values():
            if isinstance(v, float) and v == 0:
                assert str(v) == "0.0"


def test_retention_window_drops_everything_before_it(spark, case):
    tables, market = case
    with pytest.raises(MissingSeriesError):
        hourly_settlement(tables, SettlementParams(as_of="2021-06-01 00:00:00+02:00"), market)
    assert hourly_settlement(tables, SettlementParams(as_of="2021-06-01 00:00:00+02:00", check_series=False),
                             market).count() == 0


def test_missing_series_fails(spark, case):
    tables, market = case
    without_meter = tables.replace(portfolio_readings=tables.portfolio_readings.filter("id != 'v_spotreba_c'"))
    with pytest.raises(MissingSeriesError, match="spotreba_c"):
        hourly_settlement(without_meter, SettlementParams(as_of=AS_OF), market)


def test_result_does_not_depend_on_session_time_zone(spark, case):
    tables, market = case
    before = sorted(map(tuple, monthly_pnl(hourly_settlement(tables, SettlementParams(as_of=AS_OF), market)).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(map(tuple, monthly_pnl(hourly_settlement(tables, SettlementParams(as_of=AS_OF), market))
                           .collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
