"""Build the silver and gold layers, validating each relation before its downstream models."""

import json
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import asdict, astuple, dataclass, field

from pyspark.sql import DataFrame

from tickstrata.jobs import models
from tickstrata.literals import create_local_dataframe
from tickstrata.operators.spreading import estimate_partitions
from tickstrata.quality.checks import Check, count_failures
from tickstrata.session import background, run_concurrently
from tickstrata.sinks.warehouse import AUDIT, BRONZE, Warehouse
from tickstrata.sources.run_results import FAIL, MODEL, PASS, SKIPPED, SUCCESS, TEST

RESULTS_FILE = "run_results.json"
RESULTS_TABLE = "run_results"
RESULTS_SCHEMA = (
    "unique_id STRING, status STRING, relation STRING, "
    "check_name STRING, column_names STRING, failures BIGINT"
)


@dataclass(frozen=True)
class Result:
    """The outcome of a model build or data quality check."""

    unique_id: str
    status: str
    relation: str
    check_name: str | None = None
    column_names: str | None = None
    failures: int | None = None


def build_layers(
    warehouse: Warehouse, checks: Mapping[str, Sequence[Check]], gate: bool = True
) -> DataFrame:
    """Build the five models from the bronze tables, then write and return the run results.

    With ``gate``, models downstream of a failed check are skipped and keep their previous
    output. Otherwise, checks are non-blocking and run concurrently with the build.
    """
    # Clear the previous results so they cannot be mistaken for those of an unfinished build.
    results_file = warehouse.root / RESULTS_FILE
    results_file.write_text("")
    with background(warehouse.spark) as submit:
        results = _Build(warehouse, checks, gate, submit).run()

    results_df = create_local_dataframe(
        warehouse.spark, map(astuple, results), RESULTS_SCHEMA
    )
    stored_df = warehouse.replace_table(AUDIT, RESULTS_TABLE, results_df)
    results_file.write_text(
        json.dumps({"results": list(map(asdict, results))}, indent=2)
    )
    return stored_df


def get_built_models(warehouse: Warehouse) -> set[str]:
    """Return the models that succeeded in the last build. Skipped models retain stale rows."""
    text = (warehouse.root / RESULTS_FILE).read_text()
    results = json.loads(text)["results"] if text else []
    return {result["relation"] for result in results if result["status"] == SUCCESS}


@dataclass
class _Build:
    """Runner for a single build. Each step returns whether downstream models may be built."""

    warehouse: Warehouse
    checks: Mapping[str, Sequence[Check]]
    gate: bool
    start: Callable[..., Future]
    settled: list[Result] = field(default_factory=list)
    checking: list[Future] = field(default_factory=list)

    def run(self) -> list[Result]:
        branches_ready = run_concurrently(
            self.warehouse.spark, self._macro_branch, self._price_branch
        )
        self._model(models.CORRELATION, models.store_correlation, all(branches_ready))
        check_results = [
            result for future in self.checking for result in future.result()
        ]
        return sorted(self.settled + check_results, key=lambda result: result.unique_id)

    def _macro_branch(self) -> bool:
        ready = self._source("macro_indicators")
        num_partitions = self._partitions("macro_indicators")
        ready = self._model(
            models.SILVER_MACRO, models.publish_silver_macro, ready, num_partitions
        )
        return self._model(models.MACRO_WIDE, models.store_macro_wide, ready)

    def _price_branch(self) -> bool:
        ready = self._source("market_prices")
        num_partitions = self._partitions("market_prices")
        ready = self._model(
            models.SILVER_PRICES, models.publish_silver_prices, ready, num_partitions
        )
        return self._model(
            models.MARKET_DAILY, models.store_market_daily, ready, num_partitions
        )

    def _partitions(self, source: str) -> int | None:
        """Estimate a partition count for all downstream models. The source is cheaper to count."""
        return estimate_partitions(
            self.warehouse.spark, self.warehouse.table(BRONZE, source).count()
        )

    def _source(self, relation: str) -> bool:
        return self._check(relation, self.warehouse.table(BRONZE, relation))

    def _model(
        self,
        relation: str,
        build_model: Callable[[Warehouse], DataFrame],
        upstream_ready: bool,
        num_partitions: int | None = None,
    ) -> bool:
        self.settled.append(
            Result(
                f"{MODEL}.{relation}", SUCCESS if upstream_ready else SKIPPED, relation
            )
        )
        if upstream_ready:
            return self._check(relation, build_model(self.warehouse), num_partitions)
        for check in self.checks.get(relation, ()):
            self.settled.append(
                _make_check_result(relation, check.name, check.column_names, None)
            )
        return False

    def _check(
        self, relation: str, rows: DataFrame, num_partitions: int | None = None
    ) -> bool:
        if not self.checks.get(relation):
            return True
        failure_counts = count_failures(rows, self.checks[relation], num_partitions)
        future = self.start(
            lambda: [
                _make_check_result(relation, *row) for row in failure_counts.collect()
            ]
        )
        self.checking.append(future)
        return not self.gate or all(result.status == PASS for result in future.result())


def _make_check_result(
    relation: str, check_name: str, columns: str, failures: int | None
) -> Result:
    status = SKIPPED if failures is None else FAIL if failures else PASS
    unique_id = ".".join([TEST, relation, check_name, columns])
    return Result(unique_id, status, relation, check_name, columns, failures)
