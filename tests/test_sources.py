"""Tests for parsing landed feeds. All malformed responses and files are synthetic."""

import csv
import io
import json
import random
from datetime import date

from tests.support import INF, LOADED_AT, assert_rows, at, table, to_tuples
from tickstrata.sources import (
    company_files,
    macro_feed,
    primary_feed,
    raw_files,
    run_results,
)

START = date(2019, 1, 1)
HEADER = "ticker,company_name,sector\n"


def series(*observations):
    return json.dumps([{"data": day, "valor": value} for day, value in observations])


def make_quote_payload(*timestamps):
    bars = [{"date": timestamp, "close": 2} for timestamp in timestamps]
    return json.dumps({"results": [{"historicalDataPrice": bars}]})


def make_raw_bar(ticker, timestamp, close=1.0):
    return (ticker, timestamp, 1.0, 1.0, 1.0, close, 10, 0.0, 0.0)


def test_latest_valid_macro_response_is_used_for_all_series_sharing_a_code(spark):
    responses = [
        (1, 11, LOADED_AT, 200, series(("02/01/2019", "1"))),
        (
            2,
            11,
            LOADED_AT,
            200,
            series(("31/12/2018", "5"), ("2/1/2019", "2"), ("3/1/2019", "1,5")),
        ),
        (3, 11, LOADED_AT, 200, series(("02/01/2019", "3"), ("30/02/2019", "3"))),
        (4, 11, LOADED_AT, 500, series(("02/01/2019", "4"))),
        (5, 12, LOADED_AT, 200, series(("31/12/2018", "5"))),
        (6, 99, LOADED_AT, 200, series(("02/01/2019", "6"))),
    ]
    catalog_df = table(
        spark, "series_catalog", [("a", 11), ("b", 11), ("old", 12), ("lost", 13)]
    )
    validated_df = macro_feed.judge_responses(table(spark, "macro_payloads", responses))
    histories_df = macro_feed.extract_series_histories(validated_df, catalog_df, START)

    values = {at("2019-01-02"): 2.0, at("2019-01-03"): None}
    expected = [(day, name, value) for name in "ab" for day, value in values.items()]
    assert_rows(macro_feed.readings(histories_df, "series"), expected)
    expected_missing = [("old", 12, "before_start"), ("lost", 13, "no_usable_response")]
    assert_rows(macro_feed.find_missing_series(histories_df), expected_missing)


def test_raw_bars_round_trip_through_csv(spark, folder):
    tickers = [
        "",
        " A ",
        '"',
        '""',
        "a,b",
        "a\r\nb",
        "c\rd",
        "e\nf",
        "\\N",
        "g\\",
        "#h",
        "null",
    ]
    closes = [0.1 + 0.2, 5e-324, 1e308, None, -INF, 0.0] * 2
    rows = [
        make_raw_bar(ticker, "n/a", close)
        for ticker, close in zip(tickers, closes, strict=True)
    ]
    landing_path = primary_feed.write_landing_csv(
        table(spark, "primary_bars", rows), folder
    )
    assert set(to_tuples(primary_feed.read_csv(spark, landing_path))) == set(rows)


def test_raw_bars_csv_accepts_crlf_line_endings(spark, tmp_path):
    (tmp_path / "bars.csv").write_bytes(
        b"t,d,o,h,l,c,v,x,s\r\nA,n/a,1,1,1,1,10,0,0\r\n"
    )
    assert to_tuples(primary_feed.read_csv(spark, str(tmp_path))) == [
        make_raw_bar("A", "n/a")
    ]


def test_company_records_round_trip_through_csv_writer(spark, tmp_path):
    rng = random.Random(0)
    tokens = ["a", "ç", " ", ",", '"', '""', "\n", "\r\n", "\n\n", "\\", "#"]
    fields = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(900)]
    records = [fields[start : start + 3] for start in range(0, len(fields), 3)]
    records.append(["LONG3.SA", 'x,"' * 100_000, "y" * 100_000])
    dialects = {
        "lf.csv": ("\n", csv.QUOTE_MINIMAL),
        "crlf.csv": ("\r\n", csv.QUOTE_ALL),
    }
    for name, (line_end, quoting) in dialects.items():
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        writer.writerows([HEADER.strip().split(","), [], *records])
        (tmp_path / name).write_bytes(
            buffer.getvalue().removesuffix(line_end).encode("utf-8-sig")
        )

    parsed_df = company_files.parse_records(
        raw_files.read_company_files(spark, str(tmp_path))
    )
    expected = [
        (name, *(field or None for field in row))
        for name in dialects
        for row in records
    ]
    assert_rows(company_files.accepted(parsed_df), expected)


def test_rejects_malformed_records_and_files_with_bad_headers(spark):
    files = [
        (
            "mixed.csv",
            HEADER + 'A,two\nB,b,b,four\nC,5" disks,c\nD,"d"d,d\nE,"open,e\nF,f,f\n',
        ),
        ("wrong.csv", "ticker,name,sector\nG,g,g\n"),
        ("bare.csv", HEADER),
    ]
    parsed_df = company_files.parse_records(table(spark, "metadata_files", files))
    assert to_tuples(company_files.accepted(parsed_df)) == [
        ("mixed.csv", "C", '5" disks', "c")
    ]
    assert_rows(
        company_files.get_rejected_records(parsed_df),
        [
            ("mixed.csv", 1, "A,two", "bad_record"),
            ("mixed.csv", 2, "B,b,b,four", "bad_record"),
            ("mixed.csv", 4, 'D,"d"d,d', "bad_record"),
            ("mixed.csv", 5, 'E,"open,e\nF,f,f\n', "bad_record"),
            ("wrong.csv", 0, "ticker,name,sector", "bad_header"),
            ("wrong.csv", 1, "G,g,g", "bad_header"),
        ],
    )


def test_run_is_healthy_only_if_it_has_tests_and_all_pass(spark):
    def make_results_json(*entries):
        return json.dumps(
            {
                "results": [
                    {"unique_id": uid, "status": status} for uid, status in entries
                ]
            }
        )

    non_tests = [
        ("model.m", "success"),
        ("model.n", "error"),
        ("seed.s", "pass"),
        ("Test.c", "fail"),
    ]
    cases = {
        make_results_json(("test.a", "pass"), *non_tests): (
            1,
            1,
            1,
            2,
            True,
            "1/1 tests passing",
        ),
        make_results_json(("test.a", "pass"), ("test.a", "PASS")): (
            1,
            2,
            0,
            0,
            False,
            "1/2 tests passing",
        ),
        make_results_json(): (0, 0, 0, 0, False, "unknown"),
        None: (None, None, None, None, False, "unknown"),
    }
    runs_df = table(
        spark,
        "run_results",
        [(n, "d", LOADED_AT, text) for n, text in enumerate(cases)],
    )
    expected = [
        (n, "d", LOADED_AT, *summary) for n, summary in enumerate(cases.values())
    ]
    assert_rows(run_results.with_health(run_results.summarise_runs(runs_df)), expected)
