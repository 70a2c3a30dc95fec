"""Scratch storage in the cluster's shared checkpoint folder."""

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickstrata.sinks.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SINGLE_MACHINE_MASTER = re.compile(r"local(-cluster)?(\[.*\])?")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@functools.cache
def _create_local_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="tickstrata-")


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if SINGLE_MACHINE_MASTER.fullmatch(spark_context.master):
        return Location(spark, _create_local_folder())
    raise ValueError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
    )


def new_unique_folder(parent: Location, prefix: str) -> Location:
    """Return a unique folder location under ``parent``, so that runs do not collide."""
    return parent / f"{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return ``output_dir`` if set, otherwise a unique location in the shared folder."""
    if output_dir:
        return Location(spark, output_dir)
    return new_unique_folder(get_shared_folder(spark), "output")


class ScratchCopy:
    """A temporary Parquet copy of a DataFrame in the shared folder, exposed as ``rows``.

    The files are deleted when the copy is discarded, when its enclosing `scratch_scope` exits,
    or otherwise when the application ends.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        folder = new_unique_folder(get_shared_folder(spark), "scratch")
        rows.write.mode("errorifexists").parquet(folder.path)
        self._file_system, self._path = folder.resolve()
        self._file_system.deleteOnExit(self._path)
        self.rows = spark.read.schema(rows.schema).parquet(folder.path)
        if scope := _scope.get():
            scope.callback(self.discard)

    def discard(self) -> None:
        """Delete the files; ``rows`` cannot be read afterwards."""
        if self._file_system.cancelDeleteOnExit(self._path):
            self._file_system.delete(self._path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by a `ScratchCopy`.

    The copy survives executor loss, truncates lineage and gives the planner accurate size stats.
    """
    return ScratchCopy(rows).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Discard the copies this thread creates in the block on exit; write results before then."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
