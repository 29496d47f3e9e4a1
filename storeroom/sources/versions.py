"""Tables that change together, a version at a time.

A folder holds data files that are never altered and, for each version, a list of the files
that make up every table. A change writes new files beside the old ones and then
publishes the next list, so readers see all tables before the change or after it. An
update writes only those files anew that hold a changed row; the next version takes over the others.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionConflict(RuntimeError):
    """Another writer has published a version in the meantime; nothing was changed."""


class TableFolder:
    """The tables under ``root`` as of the latest version when this object was made."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        path = self._path(f"{self.root}/_versions")
        self._fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        names = [entry.getPath().getName() for entry in self._fs.listStatus(path)] if self._fs.exists(path) else []
        self.version = max((int(name.removesuffix(".json")) for name in names if name.endswith(".json")), default=0)
        self.files: dict[str, list[str]] = {}
        if self.version:
            listed = spark.read.option("wholetext", True).text(self._list_path(self.version))
            self.files = json.loads(listed.first()[0])

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _list_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:09d}.json"

    def read(self, name: str) -> DataFrame:
        """A table in this version. Later versions don't change what is read."""
        return self._read(self.files[name])

    def _read(self, files: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{file}" for file in files])

    def write(self, name: str, rows: DataFrame) -> list[str]:
        """Write ``rows`` as new files of a table and name them. No version has them until they are published."""
        part = f"{name}/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{part}")
        return sorted(f"{part}/{file.rpartition('/')[2]}" for file in self.spark.read.parquet(f"{self.root}/{part}").inputFiles())

    def rewrite(self, name: str, keys: DataFrame, on: str, change: Callable[[DataFrame], DataFrame]) -> list[str]:
        """The files of a table after a change to the rows whose ``on`` is in ``keys``.

        ``change`` gets all rows of the files that hold such a row and returns what replaces them. Only the names of these
        files reach the driver. All other files stay as they are.
        """
        held = self.read(name).select(on, F.col("_metadata.file_path").alias("_file"))
        found = held.join(keys.select(on), on, "left_semi").select("_file").distinct().collect()
        touched = {"/".join(row["_file"].split("/")[-3:]) for row in found}
        if not touched:
            return self.files[name]
        kept = [file for file in self.files[name] if file not in touched]
        return kept + self.write(name, change(self._read(sorted(touched))))

    def publish(self, files: dict[str, list[str] | None]) -> TableFolder:
        """Make the next version of the given files, with all other tables as they are, and return it. None drops a table."""
        version = self.version + 1
        draft, target = self._path(f"{self.root}/_versions/{uuid.uuid4().hex}.draft"), self._path(self._list_path(version))
        stream = self._fs.create(draft, False)
        listed = {name: some for name, some in (self.files | files).items() if some is not None}
        stream.write(json.dumps(listed).encode())
        stream.close()
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise VersionConflict(f"{self.root} already has a version {version}")
        return TableFolder(self.spark, self.root)
