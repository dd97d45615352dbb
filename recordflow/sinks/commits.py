"""Commit protocol for idempotent writes that stay hidden from all readers until committed.

Data is written to a hidden staging directory, committed by a marker at a fixed path, and then moved
to its final location. Moves are not atomic on object stores, so a retry that finds the marker only
completes the move. Nothing is deleted, and no step lists earlier writes.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from recordflow import storage
from recordflow.workspace import create_local_df

STAGING_DIR = "_staging"
_COMMITS_DIR = "_commits"
_LABELS_DIR = "_labels"


class Commit(NamedTuple):
    """A write's label and directory. ``note`` is JSON-serializable metadata from the writer."""

    label: str
    path: str
    note: Any = None


@dataclass(frozen=True)
class CommitFolder:
    """A directory with one ``<column>=<label>`` subdirectory per commit. Single writer only."""

    spark: SparkSession
    root: str
    column: str = "batch"

    def path(self, label: str) -> str:
        if not label.replace("-", "").isalnum():
            raise ValueError(
                f"a label holds only letters, digits and hyphens, unlike {label!r}"
            )
        return storage.join(self.root, f"{self.column}={label}")

    def find(self, label: str) -> Commit | None:
        """Return the commit for ``label``, if any, completing a move interrupted by a crash."""
        path = self.path(label)
        marker = storage.read_text_file(self.spark, self._marker(label))
        # Treat a truncated marker as uncommitted.
        if not (marker or "").endswith("\n"):
            return None
        relative_path, metadata = json.loads(marker)
        storage.move(self.spark, storage.join(self.root, relative_path), path)
        return Commit(label, path, metadata)

    def commit(self, label: str, write_fn: Callable[[Commit], Any]) -> Commit | None:
        """Stage and commit ``write_fn``'s output. Return None if ``label`` is already committed."""
        if self.find(label):
            return None
        staging_path = self.stage()
        return self.adopt(label, staging_path, write_fn(Commit(label, staging_path)))

    def stage(self) -> str:
        """Return a unique staging path that is hidden from readers."""
        return storage.join(self.root, STAGING_DIR, uuid.uuid4().hex)

    def adopt(self, label: str, staging_path: str, metadata: Any = None) -> Commit:
        """Commit a fully written directory at or below a path from ``stage``, under a new label."""
        path = self.path(label)
        relative_path = staging_path.removeprefix(self.root.rstrip("/"))
        storage.write_text_file(
            self.spark,
            self._marker(label),
            json.dumps([relative_path, metadata]) + "\n",
        )
        storage.move(self.spark, staging_path, path)
        return Commit(label, path, metadata)

    def read(
        self, schema: StructType, file_format: str, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all committed data, or only the committed directories in ``paths``."""
        if paths is None:
            paths = [self.root] if storage.exists(self.spark, self.root) else []
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = (
            self.spark.read.schema(schema)
            .format(file_format)
            .option("basePath", self.root)
        )
        return reader.load([storage.escape_glob(path) for path in paths]).select(
            *schema.names
        )

    def _marker(self, label: str) -> str:
        return storage.join(self.root, _COMMITS_DIR, label)


@dataclass(frozen=True)
class VersionedFolder(CommitFolder):
    """Commits numbered from 1, so the latest commit's metadata can describe a whole table."""

    column: str = "commit"

    def latest(self) -> Commit | None:
        """Find the latest version by exponential search, using O(log n) marker lookups."""
        low, high = 0, 1
        while self._is_marked(high):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self._is_marked(middle) else (low, middle)
        return self.find(str(low)) or self.find(str(low - 1))

    def append(
        self, write_fn: Callable[[Commit, Commit | None], Any], once: str | None = None
    ) -> Commit | None:
        """Commit the next version. ``write_fn`` gets the new commit and the previous one, or None.

        ``once`` is an idempotency key: if it is already committed, skip the write and return None.
        """
        claim_path = once and storage.join(self.root, _LABELS_DIR, once)
        if claim_path and self._was_made(
            storage.read_text_file(self.spark, claim_path) or ""
        ):
            return None
        previous_commit = self.latest()
        staging_path = self.stage()
        label = str(int(previous_commit.label) + 1 if previous_commit else 1)
        metadata = write_fn(Commit(label, staging_path), previous_commit)
        if claim_path:
            storage.write_text_file(
                self.spark, claim_path, f"{label} {staging_path.rpartition('/')[2]}\n"
            )
        return self.adopt(label, staging_path, metadata)

    def _is_marked(self, version: int) -> bool:
        return storage.exists(self.spark, self._marker(str(version)))

    def _was_made(self, claim: str) -> bool:
        """Check that the claimed version was committed by the claiming writer, not a later one."""
        if not claim.endswith("\n"):
            return False
        label, staging_id = claim.split()
        marker = storage.read_text_file(self.spark, self._marker(label)) or ""
        return staging_id in marker and self.find(label) is not None
