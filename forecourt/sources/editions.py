"""Atomic dataset replacement using versioned folders.

Each write goes to a new numbered folder and is published with an empty marker file once it is
complete. Readers use the highest published version. A job that stops before publishing leaves the
previous version current, and a job can read the dataset that it is about to replace.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from forecourt.sources.folders import Folder, OwnFolder

_PUBLISHED_MARKER = "_PUBLISHED"

# Retain the current version, plus the previous one for in-flight readers.
_RETAINED_VERSIONS = 2


class VersionedDataset:
    """A dataset stored as successive versions. Assumes a single writer at a time."""

    def __init__(self, root: Folder):
        self.home = root
        self._written: list[OwnFolder] = []

    def current(self) -> Folder | None:
        """Return the folder of the latest published version, or None if there is none."""
        versions = self.home.subfolders_with(_PUBLISHED_MARKER)
        return self.home / versions[-1] if versions else None

    def expired(self) -> list[Folder]:
        """List superseded and abandoned folders that a retention policy can safely delete."""
        in_use = self.home.subfolders_with(_PUBLISHED_MARKER)[-_RETAINED_VERSIONS:]
        return [
            self.home / name
            for name in self.home.subfolders()
            if in_use and name < in_use[0]
        ]

    @contextmanager
    def publish(self) -> Iterator[Folder]:
        """Yield an empty folder and publish it as the current version if the block succeeds.

        A long-running writer, such as a stream, deletes its own versions once they exceed the
        retention limit. Versions written by other runs are never deleted.
        """
        folder = self.home.next_subfolder(
            after=self.home.subfolders_with(_PUBLISHED_MARKER)
        )
        try:
            yield folder
        except Exception:
            folder.remove()
            raise
        folder.write_text(_PUBLISHED_MARKER)
        self._written.append(folder)
        while len(self._written) > _RETAINED_VERSIONS:
            self._written.pop(0).remove()
