"""A table keyed by some columns, changed only by whole merges.

Each merge writes a complete new version of the table into its own numbered folder and then
records the version number in a small commit log (itself a Parquet folder). Readers open the
highest committed version, so they see either the previous table or the complete new one.
Re-running merge number ``n`` rebuilds version ``n`` from the latest version committed before
it, so a retried merge never applies its rows twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

Combine = Callable[[DataFrame | None, DataFrame], DataFrame]


class KeyedTable:
    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], schema: T.StructType | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version long").parquet(f"{self.folder}/_commits")
        except AnalysisException:
            return None

    def committed_versions(self) -> list[int]:
        log = self._log()
        if log is None:
            return []
        return sorted(r["version"] for r in log.select("version").distinct().collect())

    def _read_version(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/v={version}")

    def read(self) -> DataFrame | None:
        """The latest committed version, or None before the first merge."""
        versions = self.committed_versions()
        if not versions:
            if self.schema is not None:
                return self.spark.createDataFrame([], self.schema)
            return None
        return self._read_version(versions[-1])

    def upsert(self, current: DataFrame | None, updates: DataFrame) -> DataFrame:
        """Rows of ``updates`` replace the rows with the same key; other rows stay."""
        if current is None:
            return updates
        return current.join(updates.select(*self.keys), self.keys, "left_anti").unionByName(updates)

    def merge(self, updates: DataFrame, version: int, combine: Combine | None = None) -> None:
        """Write version ``version`` as ``combine(previous version, updates)`` and commit it."""
        versions = [v for v in self.committed_versions() if v < version]
        base = self._read_version(versions[-1]) if versions else None
        new = (combine or self.upsert)(base, updates)
        new.write.mode("overwrite").parquet(f"{self.folder}/v={version}")
        if version not in self.committed_versions():
            self.spark.createDataFrame([(int(version),)], "version long").write.mode("append").parquet(
                f"{self.folder}/_commits"
            )
