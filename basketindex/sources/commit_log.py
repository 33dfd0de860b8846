"""A commit log that records a table's completed writes as empty marker files.

Markers are sharded into nested folders by version digits, 100 per folder, so finding the latest
commits takes a constant number of small directory listings regardless of the table's age::

    <table>/_commits/0000/00/01/0000000107.107.upsert.0.cc_num.batch-98
    <table>/_labels/batch-98/107
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from basketindex.sources.folders import MARKER_NAME_PATTERN, Folder

FULL = "full"
APPEND = "append"
UPSERT = "upsert"
FOLDED = "folded"

_COMMITS, _LABELS = "_commits", "_labels"
_MAX_VERSION = 10**10 - 1


class Commit(NamedTuple):
    """A completed write that supersedes all versions from ``replaces_from`` up to its own."""

    version: int
    replaces_from: int
    kind: str
    buckets: int
    key: str
    label: str


class CommitLog:
    """The commit log stored in a table's folder."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def newest_first(self, max_version: int | None = None) -> Iterator[Commit]:
        """Iterate over commits up to ``max_version``, newest first, listing folders lazily."""
        max_version = _MAX_VERSION if max_version is None else max_version
        max_path_parts = _version_path_parts(max_version)

        def walk(path_parts: tuple[str, ...]) -> Iterator[Commit]:
            for name in reversed(
                self._folder.markers_in("/".join([_COMMITS, *path_parts]))
            ):
                if len(path_parts) == len(max_path_parts):
                    if (commit := _parse_commit(name)).version <= max_version:
                        yield commit
                elif (*path_parts, name) <= max_path_parts:
                    yield from walk((*path_parts, name))

        return walk(()) if max_version > 0 else iter(())

    def latest(self, max_version: int | None = None) -> Commit | None:
        """Return the latest commit at or before ``max_version``, or None."""
        return next(self.newest_first(max_version), None)

    def live(self, max_version: int | None = None) -> list[Commit]:
        """Return the commits that make up the table snapshot at ``max_version``, oldest first."""
        live_commits = []
        remaining = self.newest_first(max_version)
        while commit := next(remaining, None):
            live_commits.append(commit)
            if commit.replaces_from < commit.version:
                remaining = self.newest_first(commit.replaces_from - 1)
        return live_commits[::-1]

    def labelled(self, label: str) -> Commit | None:
        """Return the commit with the given label, or None."""
        if not re.fullmatch(MARKER_NAME_PATTERN, label) or label.startswith("."):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        candidates = (
            self.latest(int(name))
            for name in self._folder.markers_in(f"{_LABELS}/{label}")
        )
        return next(
            (commit for commit in candidates if commit and commit.label == label), None
        )

    def add(self, commit: Commit) -> None:
        """Commit a write. The label is written first but ignored until the commit marker exists."""
        if commit.label:
            self._folder.touch(f"{_LABELS}/{commit.label}/{commit.version}")
        marker_name = ".".join([f"{commit.version:010d}", *map(str, commit[1:])])
        self._folder.touch(
            "/".join([_COMMITS, *_version_path_parts(commit.version), marker_name])
        )


def _version_path_parts(version: int) -> tuple[str, ...]:
    digits = f"{version:010d}"
    return digits[:4], digits[4:6], digits[6:8]


def _parse_commit(marker_name: str) -> Commit:
    version, replaces_from, kind, buckets, key, label = marker_name.split(".", 5)
    return Commit(int(version), int(replaces_from), kind, int(buckets), key, label)
