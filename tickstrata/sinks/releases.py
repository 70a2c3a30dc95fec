"""Publish full warehouse snapshots as numbered releases, one of which is current.

Each release has its own folder, which is immutable once published. Publishing and rolling back
each write one small manifest, so readers always see a single, complete release.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickstrata.sinks.files import Location
from tickstrata.sinks.versions import SLOTS, Version, VersionStore
from tickstrata.sinks.warehouse import TableUnavailableError, Warehouse


@dataclass(frozen=True)
class _ReleaseManifest:
    """The total count of published releases and the numbers not rolled back, oldest first."""

    published: int
    standing: list[int]


class ReleaseStore:
    """Manage releases under a root folder, assuming a single writer and any number of readers.

    If ``prefix`` is set, the schemas of release n are named ``<prefix>r<n>_<layer>``.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str | None = None):
        self.spark = spark
        self.root = Location(spark, root)
        self.prefix = prefix

    def current(self) -> Warehouse:
        """Open the current release for reading. The result stays pinned to that release."""
        active_releases = self._ledger().standing
        if not active_releases:
            raise TableUnavailableError(
                f"No release has been published in {self.root.path}."
            )
        return self._open(active_releases[-1])

    @contextmanager
    def draft(self) -> Iterator[Warehouse]:
        """Yield the next release for writing, and publish it only if the block succeeds.

        A failed attempt does not consume its number, so the next attempt overwrites its tables.
        """
        manifest = self._ledger()
        release_number = manifest.published + 1
        yield self._open(release_number)
        self._record(
            _ReleaseManifest(release_number, [*manifest.standing, release_number])
        )

    def roll_back(self) -> Warehouse:
        """Roll back to the release that the current one replaced, without writing any tables."""
        manifest = self._ledger()
        previous_releases = manifest.standing[:-1]
        if not previous_releases or not self._open(previous_releases[-1]).root.exists():
            raise TableUnavailableError(
                f"There is no earlier release in {self.root.path}."
            )
        self._record(_ReleaseManifest(manifest.published, previous_releases))
        return self.current()

    def _open(self, release_number: int) -> Warehouse:
        prefix = None if self.prefix is None else f"{self.prefix}r{release_number}_"
        return _Release(
            self.spark, (self.root / f"release_{release_number}").path, prefix
        )

    def _ledger(self) -> _ReleaseManifest:
        version = VersionStore(self.root).current()
        return _ReleaseManifest(**version.facts) if version else _ReleaseManifest(0, [])

    def _record(self, manifest: _ReleaseManifest) -> None:
        version_store = VersionStore(self.root)
        version_store.commit(version_store.next(**vars(manifest)))


class _Release(Warehouse):
    """A warehouse with one slot per table to avoid stale files; safe as drafts have no readers."""

    def _versions(self, layer: str, relation: str) -> VersionStore:
        return _SingleSlotVersionStore(self.root / layer / relation)


class _SingleSlotVersionStore(VersionStore):
    def next(self, **metadata) -> Version:
        current = self.current()
        return Version(current.number + len(SLOTS) if current else 0, metadata)
