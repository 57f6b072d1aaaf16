"""Settings shared by the settlement jobs.

Every value here is a default; the jobs take each one as a parameter.
"""

from __future__ import annotations

# Zone of the delivery calendar: local days, months and hours of day follow it.
MARKET_TZ = "Europe/Prague"

# Default instant up to which readings are kept, and its retention start is
# local midnight of 1 January of the year before.
DEFAULT_AS_OF = "2024-03-31 23:00:00+02:00"

# Default cutoff of point-in-time settlement (published_at <= known_at).
DEFAULT_KNOWN_AT = "2024-03-31 12:00:00+00:00"

# Default inclusive range of the hourly chart data.
DEFAULT_DT_FROM = "2023-01-01 00:00:00+01:00"
DEFAULT_DT_TO = "2023-01-31 00:00:00+01:00"

# Default range and width in pixels of the charts over the whole period.
DEFAULT_CHART_TO = "2024-03-31 23:00:00+02:00"
DEFAULT_CHART_WIDTH = 900

# Default ranges, both ends inclusive, of the P&L range report.
DEFAULT_RANGES = [
    ("2023-01-01 00:00:00+01:00", "2023-01-31 00:00:00+01:00"),
    ("2023-01-01 00:00:00+01:00", "2023-12-31 23:00:00+01:00"),
    ("2023-03-26 03:00:00+02:00", "2023-10-29 02:00:00+02:00"),
    ("2023-11-15 07:00:00+01:00", "2024-03-31 23:00:00+02:00"),
]

# Hours for which a missing price is carried forward.
DEFAULT_PRICE_MAX_AGE = 24

# Series that settlement uses: one list of allowed values per catalog column.
PRICE_SELECTION = {
    "commodity": ["EE"],
    "name": ["imbalance", "counter_imbalance"],
}
PORTFOLIO_SELECTION = {
    "commodity": ["EE"],
    "type": ["Aktualni", "prediction"],
    "name": [
        "spotreba_a+b+ztraty",
        "vspot_b2b",
        "spotreba_c",
        "vspot_b2c",
        "vyroba_a+b+c",
        "vspot_b2b_prod",
        "kladna_odchylka_mnozstvi",
        "zaporna_odchylka_mnozstvi",
    ],
}

PRICE_NAMES = ["imbalance", "counter_imbalance"]
PORTFOLIO_NAMES = PORTFOLIO_SELECTION["name"]

# Portfolio series renamed in the hourly table: source name -> hourly column.
HOURLY_RENAMES = {
    "spotreba_a+b+ztraty": "metering_b2b",
    "spotreba_c": "metering_b2c",
    "vyroba_a+b+c": "metering_prod",
    "vspot_b2b_prod": "vspot_prod",
}

SEGMENTS = ["b2b", "b2c", "prod"]

# Column order of the hourly input table and of the full hourly settlement.
HOURLY_KEY = ["portfolio_id", "balance_zone", "delivery_start"]
HOURLY_INPUTS = [
    "system_imbalance",
    "imbalance",
    "counter_imbalance",
    "vspot_b2b",
    "vspot_b2c",
    "vspot_prod",
    "metering_b2b",
    "metering_b2c",
    "metering_prod",
    "kladna_odchylka_mnozstvi",
    "zaporna_odchylka_mnozstvi",
]
HOURLY_DERIVED = [
    "deviation_b2b",
    "deviation_b2c",
    "deviation_prod",
    "odchylka_mnozstvi",
    "pnl_balancing_b2b",
    "pnl_balancing_b2c",
    "pnl_balancing_prod",
    "pnl_balancing_portfolio",
]
PNL_COLUMNS = [
    "pnl_balancing_b2b",
    "pnl_balancing_b2c",
    "pnl_balancing_prod",
    "pnl_balancing_portfolio",
]

# Chart panels: the columns each panel shows, and the units by position.
PANEL_COLUMNS = {
    "portfolio": ["pnl_balancing_portfolio", "odchylka_mnozstvi", "system_imbalance", "imbalance", "counter_imbalance"],
    "b2b": ["pnl_balancing_b2b", "deviation_b2b", "system_imbalance", "imbalance", "counter_imbalance"],
    "b2c": ["pnl_balancing_b2c", "deviation_b2c", "system_imbalance", "imbalance", "counter_imbalance"],
    "prod": ["pnl_balancing_prod", "deviation_prod", "system_imbalance", "imbalance", "counter_imbalance"],
}
PANEL_UNITS = ["[CZK]", "[MWh]", "[MWh]", "[CZK/MWH]", "[CZK/MWH]"]
DEFAULT_PANELS = ["portfolio", "b2c"]

# Series name and unit of each measure that extract files may hold.
MEASURES = {"systemova_odchylka_mwh": ("system_imbalance", "Mwh")}

# Constant attributes of the catalog rows of market series.
MARKET_SERIES = {"class": "", "source": "OTE", "granularity": "H"}
# Attributes hashed, in this order and without separator, into a series id.
SERIES_ID_ATTRIBUTES = ["name", "balance_zone", "subzone", "class", "type", "source", "granularity"]

# Revisions of system imbalance in rising precedence.
REVISIONS = ["V0", "V1", "V2"]
