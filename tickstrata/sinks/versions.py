"""Replace stored data on any file system while always keeping a complete copy available.

Data alternates between two slots. A new version overwrites the inactive slot and takes effect when
a small numbered commit record is written last. A partially written record is invalid JSON and is
ignored, so no atomic renames or subsequent cleanup are required.
"""

import json
from dataclasses import dataclass

from tickstrata.sinks.files import Location

SLOTS = ("a", "b")


@dataclass(frozen=True)
class Version:
    """A zero-based version number and its caller-supplied metadata (``facts``)."""

    number: int
    facts: dict

    @property
    def slot(self) -> str:
        return SLOTS[self.number % len(SLOTS)]


@dataclass(frozen=True)
class VersionStore:
    """Track commit records for the last two data versions in a folder. Assumes a single writer."""

    folder: Location

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        committed_versions = filter(None, map(self._read, SLOTS))
        return max(committed_versions, key=lambda version: version.number, default=None)

    def next(self, **metadata) -> Version:
        """Return the next version without writing anything."""
        current = self.current()
        return Version(current.number + 1 if current else 0, metadata)

    def commit(self, version: Version) -> None:
        """Write the commit record that makes ``version`` current."""
        self._record(version.slot).write_text(json.dumps(vars(version)))

    def _record(self, slot: str) -> Location:
        return self.folder / f"_version_{slot}.json"

    def _read(self, slot: str) -> Version | None:
        try:
            return Version(**json.loads(self._record(slot).read_text() or ""))
        except json.JSONDecodeError:
            return None
