"""Versioned output directories that are replaced atomically on rerun.

Each run writes a new numbered version and commits it as its final step. Readers use the latest committed version,
so they never see partial output or a mix of runs, such as one run's reports with another's audit log. Superseded
versions are left to the owner's retention policy: nothing under a caller's directory is ever deleted. The
``_CURRENT`` file identifies the current version for users and external systems. Each directory supports only one
writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from casewright.filesystem import HadoopDirectory

COMMIT_MARKER = "_COMMITTED"
CURRENT_POINTER = "_CURRENT"
# Written next to each committed version, so that a single directory listing shows which versions are committed.
BATCH_MARKER_TEMPLATE = "_{}.committed"
VERSION_NAME_PATTERN = re.compile(r"v(\d+)-([\w.-]+)")

# Label for a full snapshot, as opposed to an incremental batch.
FULL = "full"


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionedFolder:
    """Tracks the versions present in a directory at construction time, plus those written through this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = str(path).rstrip("/")
        self._folder = HadoopDirectory(spark, self._path)
        names = set(self._folder.names())
        version_matches = [
            match for match in map(VERSION_NAME_PATTERN.fullmatch, names) if match
        ]
        self._last_number = max((int(match[1]) for match in version_matches), default=0)
        self.committed = sorted(
            Version(int(match[1]), match[2], f"{self._path}/{match[0]}")
            for match in version_matches
            if BATCH_MARKER_TEMPLATE.format(match[0]) in names
            or self._folder.contains(f"{match[0]}/{COMMIT_MARKER}")
        )

    @contextmanager
    def new_version(self, label: str = FULL) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the ``with`` block exits without an exception."""
        self._last_number += 1
        name = f"v{self._last_number:06d}-{label}"
        if not VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-' only: {label!r}"
            )
        version = Version(self._last_number, label, f"{self._path}/{name}")
        yield version
        self._folder.touch(f"{name}/{COMMIT_MARKER}")
        self.committed.append(version)
        self._folder.touch(BATCH_MARKER_TEMPLATE.format(name))

    @property
    def latest(self) -> Version | None:
        return self.committed[-1] if self.committed else None


@contextmanager
def replacing_output(
    spark: SparkSession, output: str, label: str = FULL
) -> Iterator[str]:
    """Yield a directory for a run's outputs, which atomically supersede earlier runs when the block succeeds."""
    with VersionedFolder(spark, output).new_version(label) as version:
        yield version.path
    HadoopDirectory(spark, output).write_note(
        CURRENT_POINTER, version.path.rpartition("/")[2] + "\n"
    )


def get_current_output_path(spark: SparkSession, output: str) -> str:
    """Return the output directory of the latest committed run."""
    if latest := VersionedFolder(spark, output).latest:
        return latest.path
    raise FileNotFoundError(f"No run has completed in {output}")
