"""Layered warehouse with one catalog schema per layer and one versioned directory per table."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from tickstrata.functions import ColumnOrName
from tickstrata.sinks.files import Location
from tickstrata.sinks.scratch import resolve_output_folder
from tickstrata.sinks.versions import Version, VersionStore

LANDING = "landing"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
DASHBOARD = "dashboard"
MODELS = "models"
AUDIT = "audit"
QUARANTINE = "quarantine"

PERIOD = "stored_period"
# The table comment in the catalog records which version is registered.
VERSION_COMMENT_PREFIX = "version "


class TableUnavailableError(LookupError):
    """Raised when the stage that builds a table has not run or did not finish."""


@dataclass(frozen=True)
class TableFiles:
    """The data files of one table version, which may or may not be the current version."""

    layer: str
    relation: str
    version: Version
    folder: Location

    def read(self) -> DataFrame:
        """Read this version, including the period column if the table is partitioned."""
        schema = StructType.fromJson(self.version.facts["schema"])
        return self.folder.spark.read.schema(schema).parquet(self.folder.path)


class Warehouse:
    """Manages tables and views under one root directory.

    Schemas are named ``<prefix><layer>``. By default the prefix is derived from the root, so
    that several warehouses can share a catalog; pass ``""`` for plain ``bronze`` and ``gold``.
    If no root is given, a new directory is used.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, prefix: str | None = None
    ):
        file_system, path = resolve_output_folder(spark, root).resolve()
        self.spark = spark
        self.root = Location(spark, file_system.makeQualified(path).toString())
        digest = hashlib.sha256(self.root.path.encode()).hexdigest()
        self.prefix = f"w{digest[:12]}_" if prefix is None else prefix

    def name(self, layer: str, relation: str) -> str:
        """Return the schema-qualified name of a table or view."""
        return f"{self.prefix}{layer}.{relation}"

    def table(self, layer: str, relation: str) -> DataFrame:
        """Read a table or view by name, even if another session created or replaced it."""
        name = self.name(layer, relation)
        catalog = self.spark.catalog
        catalog_entry = catalog.getTable(name) if catalog.tableExists(name) else None
        may_be_versioned = not catalog_entry or (
            catalog_entry.description or ""
        ).startswith(VERSION_COMMENT_PREFIX)
        if may_be_versioned and (version := self._versions(layer, relation).current()):
            if (
                not catalog_entry
                or catalog_entry.description
                != f"{VERSION_COMMENT_PREFIX}{version.number}"
            ):
                self._register_version(layer, relation, version)
        elif view_definition := self._view_file(layer, relation).read_text():
            query, sources = json.loads(view_definition)
            for source in sources.values():
                self.table(*source)
            if not catalog_entry:
                self._create_view(layer, relation, query, sources)
        elif not catalog_entry:
            raise TableUnavailableError(
                f"{name} has not been built in {self.root.path}."
            )
        return self.spark.table(name).drop(PERIOD)

    def files(self, layer: str, relation: str) -> TableFiles:
        """Return the current version's files for a table written by this warehouse."""
        version_store = self._versions(layer, relation)
        if (version := version_store.current()) is None:
            raise TableUnavailableError(
                f"{layer}.{relation} is not stored in {self.root.path}."
            )
        return TableFiles(layer, relation, version, version_store.folder / version.slot)

    def period(self, layer: str, relation: str, period_start: date | None) -> DataFrame:
        """Read one partition of a period-partitioned table, pruning all others."""
        self.table(layer, relation)
        df = self.spark.table(self.name(layer, relation))
        return df.filter(col(PERIOD) == lit(period_start)).drop(PERIOD)

    def latest_period(self, layer: str, relation: str) -> DataFrame:
        """Read the latest partition of a period-partitioned table, pruning all others."""
        self.table(layer, relation)
        name = self.name(layer, relation)
        period = substring_index("partition", "=", -1).try_cast("date")
        [max_period] = (
            self.spark.sql(f"SHOW PARTITIONS {name}").agg(F.max(period)).first()
        )
        return self.period(layer, relation, max_period)

    def register_table(
        self, layer: str, relation: str, path: str, schema: StructType | None = None
    ) -> DataFrame:
        """Register existing Parquet files as an external table, without copying them."""
        self._make_room(layer, relation)
        file_system, location = Location(self.spark, path).resolve()
        name = self.name(layer, relation)
        qualified_path = file_system.makeQualified(location).toString()
        return self.spark.catalog.createTable(name, qualified_path, "parquet", schema)

    def replace_table(
        self,
        layer: str,
        relation: str,
        df: DataFrame,
        sort_by: Sequence[ColumnOrName] = (),
        period: Column | None = None,
    ) -> DataFrame:
        """Overwrite a table and return the stored result. On failure, the old version is kept.

        Each file is sorted by ``sort_by``. If given, ``period`` is a date expression to partition
        by, such as each row's month; it appears as an extra column in SQL.
        """
        return self.switch_to(self.stage_table(layer, relation, df, sort_by, period))

    def stage_table(
        self,
        layer: str,
        relation: str,
        df: DataFrame,
        sort_by: Sequence[ColumnOrName] = (),
        period: Column | None = None,
        **metadata,
    ) -> TableFiles:
        """Write a table's next version, with optional ``metadata``, without committing it."""
        version_store = self._versions(layer, relation)
        partition_columns = []
        if period is not None:
            df = df.withColumn(PERIOD, period)
            partition_columns = [PERIOD]
        if sort_by:
            df = df.sortWithinPartitions(*partition_columns, *sort_by)
        version = version_store.next(schema=df.schema.jsonValue(), **metadata)
        folder = version_store.folder / version.slot
        writer = df.write.option("partitionOverwriteMode", "STATIC")
        writer.parquet(folder.path, mode="overwrite", partitionBy=partition_columns)
        return TableFiles(layer, relation, version, folder)

    def switch_to(self, staged: TableFiles) -> DataFrame:
        """Commit and register a staged version, and return the table."""
        self._versions(staged.layer, staged.relation).commit(staged.version)
        return self._register_version(staged.layer, staged.relation, staged.version)

    def publish_view(
        self, layer: str, relation: str, query: str, **sources: tuple[str, str]
    ) -> DataFrame:
        """Create or replace a non-materialized view and return it.

        ``query`` has a ``{placeholder}`` for each ``(layer, relation)`` pair in ``sources``.
        The definition is saved in the warehouse so that sessions without a metastore can load it.
        """
        self._create_view(layer, relation, query, sources)
        self._view_file(layer, relation).write_text(json.dumps([query, sources]))
        return self.spark.table(self.name(layer, relation))

    def _versions(self, layer: str, relation: str) -> VersionStore:
        return VersionStore(self.root / layer / relation)

    def _view_file(self, layer: str, relation: str) -> Location:
        return self.root / layer / f"{relation}.view.json"

    def _register_version(
        self, layer: str, relation: str, version: Version
    ) -> DataFrame:
        name = self.name(layer, relation)
        schema = StructType.fromJson(version.facts["schema"])
        self._make_room(layer, relation)
        partition_clause = (
            f"PARTITIONED BY ({PERIOD})" if PERIOD in schema.names else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause}"
            f" LOCATION {_quote_path(self.root / layer / relation / version.slot)}"
            f" COMMENT '{VERSION_COMMENT_PREFIX}{version.number}'"
        )
        if partition_clause:
            self.spark.catalog.recoverPartitions(name)
        return self.spark.table(name).drop(PERIOD)

    def _create_view(
        self, layer: str, relation: str, query: str, sources: dict
    ) -> None:
        self._create_schema(layer)
        source_names = {
            placeholder: self.name(*source) for placeholder, source in sources.items()
        }
        statement = query.format(**source_names) if source_names else query
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(layer, relation)} AS {statement}"
        )

    def _make_room(self, layer: str, relation: str) -> None:
        self._create_schema(layer)
        name = self.name(layer, relation)
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists and does not belong to this warehouse."
                )
            self.spark.catalog.refreshTable(name)
            self.spark.sql(f"DROP TABLE {name}")

    def _create_schema(self, layer: str) -> None:
        folder = _quote_path(self.root / layer)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.prefix}{layer} LOCATION {folder}"
        )


def _quote_path(folder: Location) -> str:
    return "'" + folder.path.replace("\\", "\\\\").replace("'", "\\'") + "'"
