"""Monthly reports on a few hourly rows, with results worked out by hand."""

from datetime import date, datetime

from gridsettle.operators.reports import counter_price_share, forecast_accuracy, pnl_rollup

JANUARY, FEBRUARY = date(2023, 1, 31), date(2023, 2, 28)


def test_rollup_adds_hours_up_to_every_level(spark):
    hourly = spark.createDataFrame(
        [
            (1, "A", datetime(2023, 1, 5, 10), 10.0, 1.0),
            (1, "A", datetime(2023, 1, 5, 11), -4.0, 2.0),
            (2, "A", datetime(2023, 1, 5, 10), 1.0, None),
            # 23:30 UTC on the last of January is February in the market's zone.
            (1, "B", datetime(2023, 1, 31, 23, 30), 100.0, 8.0),
        ],
        "portfolio_id long, balance_zone string, delivery_start timestamp, pnl_balancing_portfolio double, odchylka_mnozstvi double",
    )
    assert {tuple(r) for r in pnl_rollup(hourly).collect()} == {
        ("portfolio", 1, "A", JANUARY, 6.0, 3.0, 2),
        ("portfolio", 2, "A", JANUARY, 1.0, None, 1),
        ("portfolio", 1, "B", FEBRUARY, 100.0, 8.0, 1),
        ("zone", None, "A", JANUARY, 7.0, 3.0, 3),
        ("zone", None, "B", FEBRUARY, 100.0, 8.0, 1),
        ("month", None, None, JANUARY, 7.0, 3.0, 3),
        ("month", None, None, FEBRUARY, 100.0, 8.0, 1),
        ("all", None, None, None, 107.0, 11.0, 4),
    }


def test_forecast_accuracy_by_segment(spark):
    segments = "deviation_b2b double, metering_b2b double, deviation_b2c double, metering_b2c double, deviation_prod double, metering_prod double"
    hourly = spark.createDataFrame(
        [
            (1, "A", datetime(2023, 1, 5, 10), 3.0, 10.0, 0.0, 0.0, -2.0, 4.0),
            (1, "A", datetime(2023, 1, 5, 11), -1.0, 6.0, 0.0, 0.0, -4.0, 8.0),
        ],
        f"portfolio_id long, balance_zone string, delivery_start timestamp, {segments}",
    )
    assert {tuple(r) for r in forecast_accuracy(hourly).collect()} == {
        (1, "A", "b2b", JANUARY, 2.0, 1.0, 16.0, 0.25, 2),
        (1, "A", "b2c", JANUARY, 0.0, 0.0, 0.0, None, 2),
        (1, "A", "prod", JANUARY, 3.0, -3.0, 12.0, 0.5, 2),
    }


def test_counter_price_share_of_opposite_volumes(spark):
    hourly = spark.createDataFrame(
        [
            (1, "A", datetime(2023, 1, 5, 10), 5.0, 3.0, -1.0),  # the shortfall of 1 opposes the system
            (1, "A", datetime(2023, 1, 5, 11), -5.0, 2.0, 0.0),  # the surplus of 2 does
            (2, "A", datetime(2023, 1, 5, 10), 5.0, 0.0, 0.0),
        ],
        "portfolio_id long, balance_zone string, delivery_start timestamp, system_imbalance double, "
        "kladna_odchylka_mnozstvi double, zaporna_odchylka_mnozstvi double",
    )
    assert {tuple(r) for r in counter_price_share(hourly).collect()} == {
        (1, "A", JANUARY, 3.0, 6.0, 0.5),
        (2, "A", JANUARY, 0.0, 0.0, None),
    }
