"""Tests for pipeline stages, individually and end to end: writes, rejected loads and skips."""

import json
from datetime import date

import pytest

from tests.support import (
    LOADED_AT,
    assert_rows,
    connect_duckdb,
    get_file_mtimes,
    write_input_tables,
    replace_inputs,
    to_tuples,
)
from tickstrata import cli
from tickstrata.definitions import definition
from tickstrata.jobs import load, models, queries
from tickstrata.sinks.releases import ReleaseStore
from tickstrata.sinks.warehouse import BRONZE, DASHBOARD, GOLD, QUARANTINE, Warehouse

SERIES_CODES = {"selic_daily": 11, "ipca_monthly": 433, "usd_brl": 1}
MODEL_DEPENDENCIES = {
    models.SILVER_MACRO: ["macro_indicators"],
    models.SILVER_PRICES: ["market_prices"],
    models.MACRO_WIDE: [models.SILVER_MACRO],
    models.MARKET_DAILY: [models.SILVER_PRICES],
    models.CORRELATION: [models.MACRO_WIDE, models.MARKET_DAILY],
}


def make_raw_bar(day, close):
    return (
        "A.SA",
        f"2019-01-{day:02} 00:00:00-02:00",
        1.0,
        1.0,
        1.0,
        close,
        10,
        0.0,
        0.0,
    )


@pytest.fixture
def clean_feeds(spark, tmp_path):
    """Write raw feeds that pass every data quality check and return their directory."""
    payload = json.dumps(
        [{"data": f"{day}/1/2019", "valor": day % 4 + 1} for day in range(1, 10)]
    )
    return write_input_tables(
        tmp_path / "data",
        series_catalog=list(SERIES_CODES.items()),
        macro_payloads=[
            (code, code, LOADED_AT, 200, payload) for code in SERIES_CODES.values()
        ],
        ticker_universe=[("A.SA",), ("GONE.SA",)],
        primary_bars=[make_raw_bar(day, 10.0 + day % 3) for day in range(1, 9)],
        fallback_payloads=[],
        metadata_files=[
            ("a.csv", "ticker,company_name,sector\nA.SA,Alpha,Energy\nbroken\n")
        ],
    )


def expected_gated_outcomes(conn):
    report = conn.sql(definition("quality_report")).fetchall()
    failed = {row[0] for row in report if row[-1] == "fail"}
    skipped = set()
    for model, dependencies in MODEL_DEPENDENCIES.items():
        if (failed | skipped) & set(dependencies):
            skipped.add(model)
        yield f"model.{model}", "skipped" if model in skipped else "success", None
    for relation, check, columns, failures, status in report:
        outcome = ("skipped", None) if relation in skipped else (status, failures)
        yield f"test.{relation}.{check}.{columns}", *outcome


def test_gated_build_skips_only_models_downstream_of_failures(
    spark, data_dir, tmp_path
):
    conn = connect_duckdb(data_dir)
    expected = [("raw", *outcome) for outcome in expected_gated_outcomes(conn)]
    raw_count = len(conn.sql("FROM market_prices").fetchall())
    where_template = "WHERE date IS NOT NULL AND {} IS NOT NULL AND isfinite({})"
    replace_inputs(
        conn,
        macro_indicators="FROM macro_indicators "
        + where_template.format("series", "value"),
        market_prices="FROM market_prices " + where_template.format("ticker", "close"),
    )
    expected += [("screened", *outcome) for outcome in expected_gated_outcomes(conn)]

    assert_rows(queries.gated_build(spark, data_dir, str(tmp_path)), expected)
    quarantined_df = Warehouse(spark, str(tmp_path / "screened")).table(
        QUARANTINE, "market_prices"
    )
    assert quarantined_df.count() == raw_count - len(
        conn.sql("FROM market_prices").fetchall()
    )


def test_cli_runs_stages_individually(spark, clean_feeds, tmp_path):
    root = tmp_path / "warehouse"

    def run_stage(stage, *options):
        # Simulate a new process: a new schema prefix hides tables registered by earlier stages.
        return cli.main(
            [stage, "--warehouse", str(root), "--schema-prefix", f"{stage}_", *options]
        )

    assert run_stage("load", "--data", clean_feeds) == cli.EXIT_SUCCESS
    assert run_stage("build", "--data", clean_feeds) == cli.EXIT_SUCCESS
    assert run_stage("publish", "--ticker", "A.SA") == cli.EXIT_SUCCESS
    assert (
        run_stage("status", "--run-time", "2021-01-29T19:30:45-03:00")
        == cli.EXIT_SUCCESS
    )
    assert json.loads((root / "status/status.json").read_text()) == {
        "last_run_utc": "2021-01-29T22:30:45Z",
        "tests_passed": 21,
        "tests_total": 21,
        "models_succeeded": 5,
        "models_total": 5,
        "row_counts": {"gold_market_daily": 8, "gold_macro_wide": 9},
    }
    badge = json.loads((root / "status/badge.json").read_text())
    assert (badge["message"], badge["color"]) == ("21/21 tests passing", "brightgreen")

    skipped_dirs = [
        root / GOLD / name for name in (models.MARKET_DAILY, models.CORRELATION)
    ]
    unchanged_dirs = [*skipped_dirs, root / DASHBOARD]
    mtimes_before = [get_file_mtimes(path) for path in unchanged_dirs]
    write_input_tables(clean_feeds, primary_bars=[make_raw_bar(20, None)])
    assert run_stage("refresh", "--data", clean_feeds) == cli.EXIT_CHECKS_FAILED
    assert (
        all(mtimes_before)
        and [get_file_mtimes(path) for path in unchanged_dirs] == mtimes_before
    )
    badge = json.loads((root / "status/badge.json").read_text())
    assert (badge["message"], badge["color"]) == ("12/21 tests passing", "red")

    assert run_stage("refresh", "--data", clean_feeds, "--screen") == cli.EXIT_SUCCESS
    assert Warehouse(spark, str(root)).table(QUARANTINE, "market_prices").count() == 1


def test_restart_discards_output_of_interrupted_run(
    spark, clean_feeds, tmp_path, monkeypatch
):
    def raise_interrupted(_):
        raise InterruptedError

    root = str(tmp_path / "warehouse")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(models, "store_correlation", raise_interrupted)
        queries.full_refresh_run(spark, clean_feeds, output_dir=root)
    [row] = to_tuples(
        queries.full_refresh_run(spark, clean_feeds, date(2019, 1, 4), output_dir=root)
    )
    assert row[:4] == (18, 5, 5, 6)
    assert row[6:] == (4, 21, 21, "21/21 tests passing")


def test_gated_run_summary_matches_for_existing_and_new_warehouse(
    spark, clean_feeds, tmp_path
):
    def run_gated_refresh(dir_name):
        root = str(tmp_path / dir_name)
        return queries.full_refresh_run(
            spark, clean_feeds, output_dir=root, gate=True
        ).first()

    assert run_gated_refresh("used").market_daily_rows == 8
    write_input_tables(clean_feeds, primary_bars=[make_raw_bar(20, None)])
    rerun = run_gated_refresh("used")
    assert rerun == run_gated_refresh("new")
    assert (rerun.market_daily_rows, rerun.n_observations, rerun.macro_wide_rows) == (
        None,
        None,
        9,
    )


def test_load_commits_neither_table_when_one_fails(
    spark, clean_feeds, tmp_path, monkeypatch
):
    def fail_on_prices(
        warehouse, layer, relation, df, stage_table=Warehouse.stage_table
    ):
        if relation == "market_prices":
            raise InterruptedError
        return stage_table(warehouse, layer, relation, df)

    root = str(tmp_path / "warehouse")
    stats_before = to_tuples(
        queries.load_bronze(spark, clean_feeds, output_dir=root).drop("status")
    )
    monkeypatch.setattr(Warehouse, "stage_table", fail_on_prices)
    with pytest.raises(InterruptedError):
        queries.load_bronze(spark, clean_feeds, date(2019, 1, 4), root)
    assert_rows(load.get_bronze_stats(Warehouse(spark, root)), stats_before)


def test_empty_run_history_overwrites_green_badge(spark, tmp_path):
    results = json.dumps({"results": [{"unique_id": "test.a", "status": "pass"}]})
    for runs, color in [
        ([(1, "main", LOADED_AT, results)], "brightgreen"),
        ([], "red"),
    ]:
        data_dir = write_input_tables(
            tmp_path / color, run_results=runs, market_prices=[], macro_indicators=[]
        )
        queries.write_run_status(spark, data_dir, str(tmp_path / "warehouse"))
        assert (
            json.loads((tmp_path / "warehouse/status/badge.json").read_text())["color"]
            == color
        )


def test_rejected_load_leaves_warehouse_unchanged(spark, clean_feeds, tmp_path):
    root = tmp_path / "warehouse"
    result_df = queries.load_bronze(spark, clean_feeds, output_dir=str(root))
    expected = [
        ("macro_indicators", "replaced", 27, 3, 0),
        ("market_prices", "replaced", 8, 1, 0),
    ]
    assert_rows(result_df, expected)
    mtimes_before = get_file_mtimes(root)
    expected_rejected = [(name, "refused", None, None, None) for name, *_ in expected]

    day_after_last_bar = date(2019, 1, 9)
    assert_rows(
        queries.load_bronze(spark, clean_feeds, day_after_last_bar, str(root)),
        expected_rejected,
    )
    write_input_tables(clean_feeds, series_catalog=[("never_served", 5)])
    assert_rows(
        queries.load_bronze(spark, clean_feeds, output_dir=str(root)), expected_rejected
    )
    assert queries.full_refresh_run(spark, clean_feeds, output_dir=str(root)).isEmpty()
    assert get_file_mtimes(root) == mtimes_before
    assert Warehouse(spark, str(root)).table(BRONZE, "market_prices").count() == 8


def test_empty_warehouse_fails_publish_and_reports_unknown_status(spark, tmp_path):
    assert cli.main(["publish", "--warehouse", str(tmp_path)]) == cli.EXIT_INPUT_MISSING
    assert cli.main(["status", "--warehouse", str(tmp_path)]) == cli.EXIT_SUCCESS
    assert (
        json.loads((tmp_path / "status/status.json").read_text())["tests_total"] is None
    )
    assert (
        json.loads((tmp_path / "status/badge.json").read_text())["message"] == "unknown"
    )


def test_release_with_failed_check_requires_override_and_supports_rollback(
    spark, clean_feeds, tmp_path
):
    root = str(tmp_path / "releases")
    release_args = ["release", "--warehouse", root, "--data", clean_feeds]

    def count_bronze_bars():
        return (
            ReleaseStore(spark, root).current().table(BRONZE, "market_prices").count()
        )

    assert cli.main(release_args) == cli.EXIT_SUCCESS and count_bronze_bars() == 8
    write_input_tables(clean_feeds, primary_bars=[make_raw_bar(9, None)])
    assert cli.main(release_args) == cli.EXIT_CHECKS_FAILED and count_bronze_bars() == 8
    assert (
        cli.main([*release_args, "--report-only"]) == cli.EXIT_SUCCESS
        and count_bronze_bars() == 9
    )
    assert (
        cli.main(["roll-back", "--warehouse", root]) == cli.EXIT_SUCCESS
        and count_bronze_bars() == 8
    )
    assert cli.main(["roll-back", "--warehouse", root]) == cli.EXIT_INPUT_MISSING
