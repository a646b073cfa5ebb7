"""Atomic commits on a plain file system.

Data is written to new directories under ``data/``. It becomes visible when a small versioned commit marker
referencing them appears under ``_commits/``. Committed data is never modified or deleted, so readers keep
a consistent snapshot and a failed writer leaves only unreferenced directories.
"""

import json
from uuid import uuid4

from pyspark.sql import SparkSession

from bibliomart import files

DATA_FOLDER = "data/"


class CommitConflictError(RuntimeError):
    """Another writer committed this version first. Each location supports one writer at a time."""


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def new_folder(self, name: str) -> str:
        """Return a unique data path, relative to the root so that the root directory can be moved."""
        return f"{DATA_FOLDER}{name}/{uuid4().hex}"

    def locate(self, path: str) -> str:
        return f"{self.root}/{path}" if path.startswith(DATA_FOLDER) else path

    def latest_version(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, so exponential search avoids a full listing."""
        low, high = 0, 1
        while files.exists(self.spark, self._marker(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self._marker(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._marker(version)))

    def publish(self, version: int, manifest: dict) -> None:
        try:
            files.write_text_atomically(
                self.spark, self._marker(version), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise CommitConflictError(
                f"version {version} of {self.root} is already published"
            ) from error

    def _marker(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"
