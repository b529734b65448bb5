"""Tables that change as a whole: readers see all of an update or nothing of it.

A table is a list of parts, each a folder that is never changed once written.  A version is a small file that names
its parts, oldest first; it gets its name only when it is complete.  A stop during an update leaves the newest
version as it was, and a reader that has begun keeps the parts it started with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class PublishedTable:
    """A table under ``folder`` whose parts replace each other by ``key``.

    All rows of a key lie in the newest part that has the key, so an update writes only the keys it touches.  After
    ``max_parts`` parts, the next update first joins them to one.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, max_parts: int = 8):
        self.spark, self.folder, self.key, self.max_parts = spark, folder.rstrip("/"), key, max_parts

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._path(self.folder).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[str]:
        """Names of the complete versions, oldest first."""
        files, home = self._files(), self._path(f"{self.folder}/versions")
        names = [s.getPath().getName() for s in files.listStatus(home)] if files.exists(home) else []
        return sorted(n for n in names if n.isdigit())

    def parts(self) -> list[str]:
        """Part names of the newest version, oldest part first; none before the first update."""
        versions = self.versions()
        if not versions:
            return []
        return [r.value for r in self.spark.read.text(f"{self.folder}/versions/{versions[-1]}", wholetext=True).collect()][0].split()

    def read(self) -> DataFrame | None:
        """The newest version, or None before the first update."""
        table = None
        for part in self.parts():
            newer = self.spark.read.parquet(f"{self.folder}/parts/{part}")
            if table is not None:
                newer = table.join(newer.select(self.key).distinct(), self.key, "left_anti").unionByName(newer)
            table = newer
        return table

    def _write(self, rows: DataFrame) -> str:
        part = uuid.uuid4().hex
        rows.write.parquet(f"{self.folder}/parts/{part}")
        return part

    def update(self, rows: DataFrame) -> DataFrame:
        """Publish a version in which ``rows`` are all rows of their keys; other keys stay as they are.

        Returns the rows as written, so that what follows from them needs no second pass over the table.
        """
        parts = self.parts()
        if len(parts) >= self.max_parts:
            parts = [self._write(self.read())]
        part = self._write(rows)
        self._publish([*parts, part])
        return self.spark.read.parquet(f"{self.folder}/parts/{part}")

    def _publish(self, parts: list[str]) -> None:
        number = int((self.versions() or ["0"])[-1]) + 1
        files, home = self._files(), f"{self.folder}/versions"
        draft = self._path(f"{home}/draft-{uuid.uuid4().hex}")
        out = files.create(draft, False)
        out.write(bytearray("\n".join(parts).encode()))
        out.close()
        if not files.rename(draft, self._path(f"{home}/{number:012d}")):
            raise RuntimeError(f"another writer published version {number} of {self.folder}")
