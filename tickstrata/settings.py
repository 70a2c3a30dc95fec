"""Default job parameters."""

from datetime import UTC, date, datetime

# The macro series that the gold layer is built from.
INTEREST_RATE = "selic_daily"
EXCHANGE_RATE = "usd_brl"
INFLATION = "ipca_monthly"

# Each load ingests the full history from this date onward.
START_DATE = date(2019, 1, 1)

# Ticker suffix required by the primary source but not used by the fallback source.
EXCHANGE_SUFFIX = ".SA"

# Window sizes, in bars, of the fast and slow moving averages.
AVERAGE_LENGTHS = (7, 30)

SESSIONS_PER_YEAR = 252

# The ticker on the dashboard's main chart.
FEATURED_TICKER = "ZORVA3.SA"

# Fixed output timestamp for named queries, so that their results are reproducible.
SNAPSHOT_TIME = datetime(2021, 1, 29, 22, 30, 45, tzinfo=UTC)

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2020, 7, 1)
