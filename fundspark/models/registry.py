"""Saved models by name: every fit is a new version, and jobs that score load the newest whole one.

A version is a folder of its own.  An empty marker file is written into it last, so a fit that stops half-way
leaves the version before it in use, and a job that scores never sees half a model.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from fundspark.session import checkpoint_root

MARKER = "_COMPLETE"


class ModelRegistry:
    """Versions of named models under one shared folder (by default ``models`` in the checkpoint folder)."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or f"{checkpoint_root(spark).rstrip('/')}/models").rstrip("/")

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._path(self.folder).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def publish(self, name: str, save: Callable[[str], object]) -> str:
        """Let ``save`` write a model to a fresh folder, then make that the newest version.  Returns the folder."""
        path = f"{self.folder}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        save(path)
        self._files().create(self._path(f"{path}/{MARKER}"), False).close()
        return path

    def latest(self, name: str) -> str:
        """The folder of the newest whole version."""
        files, home = self._files(), self._path(f"{self.folder}/{name}")
        versions = sorted((s.getPath().getName() for s in files.listStatus(home)), reverse=True) if files.exists(home) else []
        for version in versions:
            if files.exists(self._path(f"{self.folder}/{name}/{version}/{MARKER}")):
                return f"{self.folder}/{name}/{version}"
        raise LookupError(f"no saved model {name!r} in {self.folder}; run the job that fits it first")
