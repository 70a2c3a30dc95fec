"""A small synthetic market dataset covering a wide range of data quality issues.

The data is skewed, with a third of the bars on one ticker. Macro readings have intraday
timestamps, and the API responses and files are deliberately corrupted.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.support import INF, NAN, write_input_tables

FIRST_DAY = datetime(2019, 2, 20)
DAYS = [FIRST_DAY + timedelta(days=offset) for offset in range(0, 680, 3)]
FETCHED_AT = datetime(2021, 1, 29)
SKEWED_TICKER = "ZORVA3.SA"
TICKERS = [
    SKEWED_TICKER,
    "AAA3.SA",
    "BBB4.SA",
    "aaa3.sa",
    " AAA3.SA",
    "",
    "ÇÃO3.SA",
    "X.SA.SA",
    "FLAT3.SA",
]
SERIES = {"selic_daily": 11, "usd_brl": 1, "ipca_monthly": 433, "twin": 11, "output": 7}
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "<html>busy</html>",
    "[]",
    "{}",
    "null",
    '{"results":[{}]}',
]


def write(data_dir, seed=0):
    """Write all input tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)
    return write_input_tables(
        data_dir,
        market_prices=_add_dirty_data(rng, _generate_prices(rng)),
        macro_indicators=_add_dirty_data(rng, _generate_readings(rng)),
        ticker_metadata=[
            (rng.choice([*TICKERS[:6], None]), rng.choice(["Z", "a", "", None]), sector)
            for sector in ["Mining", "mining", "Água", None, "Unknown", ""] * 2
        ],
        metadata_files=[
            (
                "a.csv",
                '\ufeffticker,company_name,sector\r\n\r\nAAA3.SA,"A, ""B""\r\nC",Mining\r\n',
            ),
            (
                "b.csv",
                'ticker,company_name,sector\n,"",\nBBB4.SA,two\nNEW3.SA, N ,Água\nQ,"open,x',
            ),
            ("c.csv", "symbol,company_name,sector\nZORVA3.SA,Z,Mining\n"),
            ("d.csv", ""),
        ],
        ticker_universe=[
            (ticker,) for ticker in [*TICKERS, SKEWED_TICKER, "BBB4", "NOWHERE.SA"]
        ],
        series_catalog=list(SERIES.items()),
        primary_bars=_generate_primary_bars(rng),
        fallback_payloads=_generate_fetch_attempts(
            rng, ["ZORVA3", "AAA3", "BBB4", "X.SA", "OTHER"], _generate_quote_payload
        ),
        macro_payloads=_generate_fetch_attempts(
            rng, [11, 1, 433, 7, 99], _generate_series_payload
        ),
        run_results=_generate_runs(rng),
    )


def _walk(rng, count, value):
    for _ in range(count):
        value *= 1 + rng.choice(
            [0, rng.gauss(0, 0.02), rng.gauss(0, 0.02), rng.gauss(0, 0.03)]
        )
        yield float(f"{value:.2f}")


def _random_timestamps(rng, day, count):
    return [
        day + timedelta(hours=rng.choice([0, 0, 0, 13, 15.5, 23.99]))
        for _ in range(count)
    ]


def _generate_prices(rng):
    rows = []
    for ticker in TICKERS:
        days = (
            DAYS
            if ticker in (SKEWED_TICKER, "AAA3.SA")
            else DAYS[rng.randrange(100) :][:150]
        )
        bars_per_day = 4 if ticker == SKEWED_TICKER else 1
        timestamps = sorted(
            ts for day in days for ts in _random_timestamps(rng, day, bars_per_day)
        )
        for ts, close in zip(timestamps, _walk(rng, len(timestamps), 50), strict=True):
            close = (
                0.1 if ticker == "FLAT3.SA" else close * rng.choice([1] * 200 + [10])
            )
            volume = rng.randrange(1, 50) * (10**9 if ticker == SKEWED_TICKER else 100)
            rows.append((ts, ticker, close + 0.5, close + 1, close - 1, close, volume))
    renamed_rows = [
        (row[0], "OLD3.SA", *row[2:]) for row in rows if row[1] == "BBB4.SA"
    ][:6]
    one_year_boundary_rows = [
        (FIRST_DAY + timedelta(days=n), SKEWED_TICKER, *[9.0] * 4, 1)
        for n in (-1, 364, 365)
    ]
    return rows + renamed_rows + one_year_boundary_rows


def _generate_readings(rng):
    rows = []
    for series, initial_value in [
        ("selic_daily", 0.9),
        ("usd_brl", 4),
        ("output", -70),
        ("Retired", 3),
    ]:
        timestamps = sorted(
            ts
            for day in DAYS
            for ts in _random_timestamps(rng, day, rng.choice([0, 1, 2, 2]))
        )
        rows += zip(
            timestamps,
            [series] * len(timestamps),
            _walk(rng, len(timestamps), initial_value),
            strict=True,
        )
    months = [
        datetime(year, month, 1) for year in (2019, 2020) for month in range(4, 13)
    ]
    inflation_rates = [0.3, -0.2, 0.0, -100.0]
    return rows + [
        (month, "ipca_monthly", rng.choice(inflation_rates)) for month in months
    ]


def _add_dirty_data(rng, rows):
    """Add arrival timestamps, duplicates and corrupted rows, some of which have no valid copy."""

    def corrupt_row(row):
        index = rng.randrange(len(row))
        bad_values = {float: [NAN, INF, -INF, 0.0, -1.0, 7.0], int: [0, -5]}.get(
            type(row[index]), []
        )
        return (*row[:index], rng.choice([None, *bad_values]), *row[index + 1 :])

    dirty_rows = []
    for row in rows:
        copies = rng.choice(
            [[row]] * 12 + [[row, row], [row, corrupt_row(row)], [corrupt_row(row)]]
        )
        for copy in copies:
            dirty_rows.append(
                (*copy, row[0] + timedelta(days=rng.choice([0, 0, 0.9, -2, 45, 400])))
            )
    rng.shuffle(dirty_rows)
    return dirty_rows


def _generate_primary_bars(rng):
    rows = []
    for ticker in [
        SKEWED_TICKER,
        "AAA3.SA",
        "AAA3",
        " AAA3.SA",
        "",
        'odd,"name"\n2',
        "BBB4.SA",
    ]:
        for day, close in zip(DAYS, _walk(rng, len(DAYS), 30), strict=True):
            for ts in _random_timestamps(rng, day, rng.choice([0, 1, 1, 1, 2])):
                close = rng.choice([close] * 20 + [None, NAN, INF, 0.0])
                dividend = rng.choice([0.0] * 30 + [0.4, 1e6, NAN, None, -1.0])
                split = rng.choice([0.0] * 90 + [2.0, 0.5, INF, None])
                ts_string = (
                    f"{ts:%Y-%m-%d %H:%M:%S}{rng.choice(['-03:00', '+05:30', ''])}"
                )
                rows.append(
                    (ticker, ts_string, 1.5, -INF, None, close, 2**40, dividend, split)
                )
    valid_values = (1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0)
    return [
        *rows,
        ("BBB4.SA", "2019-02-30 00:00:00", *valid_values),
        ("aaa3.sa", "2019-03-01 00:00:00 ", *valid_values),
        ("X.SA.SA", "2018-12-31 23:59:59-02:00", *valid_values),
    ]


def _generate_quote_payload(rng):
    days = [datetime(2018, 12, 31), *DAYS[rng.randrange(50) :]]
    bars = [
        {
            "date": rng.choice([int(ts.replace(tzinfo=UTC).timestamp())] * 30 + [None]),
            "open": rng.choice([close] * 20 + ["12.5", True, None, [1]]),
            "close": rng.choice([close] * 20 + [10, 0, "NaN"]),
            "volume": rng.choice([500] * 20 + [2**40, 1.5, "7"]),
        }
        for day, close in zip(days, _walk(rng, len(days), 30), strict=True)
        for ts in _random_timestamps(rng, day, rng.choice([1, 1, 2]))
    ]
    return {
        "results": [
            {"historicalDataPrice": [*bars, *rng.choice([[], [None, 3]])]},
            "ignored",
        ]
    }


def _generate_series_payload(rng):
    days = [datetime(2018, 12, 31), *DAYS, DAYS[0]]
    edge_cases = [
        "",
        None,
        " 2.5 ",
        "1,5",
        "NaN",
        "1.5d",
        "1.5e+02",
        "1e999",
        "-.5",
        "+3.",
        4.25,
        True,
    ]
    return [
        {
            "data": rng.choice(
                [f"{day:%d/%m/%Y}", f"{day.day}/{day.month}/{day.year}"]
            ),
            "valor": rng.choice([str(value)] * 60 + edge_cases),
        }
        for day, value in zip(days, _walk(rng, len(days), 4), strict=True)
    ]


def _generate_fetch_attempts(rng, keys, generate_payload):
    attempts = []
    for key in keys:
        payload = json.dumps(generate_payload(rng))
        bad_date_payload = payload.replace("/2019", "/19", 1).replace(
            '"date": 15', '"date": 1.5', 1
        )
        bad_payloads = [
            payload[:-9],
            payload + "]",
            payload.replace('"', "'"),
            bad_date_payload,
            *MALFORMED_PAYLOADS,
        ]
        attempts += [
            (key, 200, payload),
            (key, 200, json.dumps(generate_payload(rng), indent=1)),
        ]
        attempts += [(key, 429, payload), (key, None, None)]
        attempts += [
            (key, 200, bad_payload) for bad_payload in rng.sample(bad_payloads, 7)
        ]
    rng.shuffle(attempts)
    return [
        (attempt_id, key, FETCHED_AT, *response)
        for attempt_id, (key, *response) in enumerate(attempts)
    ]


def _generate_runs(rng):
    unique_ids = [
        "test.a",
        "test.a",
        "test.b",
        "Test.c",
        "unit_test.d",
        "model.m",
        None,
    ]
    statuses = ["pass"] * 9 + ["fail", "fail", "error", "warn", "PASS", "success", None]
    runs = []
    for run_id in rng.sample(range(1000), 150):
        entries = [
            {"unique_id": unique_id, "status": rng.choice(statuses)}
            for unique_id in rng.sample(unique_ids, rng.randrange(len(unique_ids)))
        ]
        results_json = json.dumps(
            {"results": entries + rng.choice([[], [], ["test.e", {"status": 1}]])}
        )
        payload = rng.choice(
            [results_json] * 40
            + [results_json[:-1], '{"results":{}}', *MALFORMED_PAYLOADS]
        )
        runs.append((run_id, rng.choice("aaaabc"), rng.choice(DAYS[:60]), payload))
    return runs
