"""Tables that are published together, as one version.

A run writes several tables one after the other. Readers must see all of them
or none, and a run that stopped halfway must go on where it stopped. Each
finished table is entered in a small log of steps, and the version counts only
once its last entry, the publication, is there. Nothing is ever overwritten: a
table that was written but not entered is written again beside it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STEPS = "run string, step string, path string, published bigint"


@dataclass(frozen=True)
class VersionedTables:
    """Versions of a set of tables under the folder ``root``, which all machines must share."""

    spark: SparkSession
    root: str

    def _steps(self) -> DataFrame:
        try:
            return self.spark.read.schema(_STEPS).parquet(f"{self.root}/steps")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _STEPS)

    def _enter(self, run: str, step: str, path: str | None, published: int | None = None) -> None:
        # One row in one file, which the writer moves into place whole.
        self.spark.createDataFrame([(run, step, path, published)], _STEPS).coalesce(1).write.mode("append").parquet(f"{self.root}/steps")

    def step(self, run: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table ``name`` of ``run``: as written before, or built, written and entered now."""
        return self.spark.read.parquet(self.step_path(run, name, build))

    def step_path(self, run: str, name: str, build: Callable[[], DataFrame], split_by: str | None = None) -> str:
        """Like ``step``, but returns the table's folder, which has one sub-folder per value of ``split_by``."""
        done = self._steps().where((F.col("run") == run) & (F.col("step") == name) & F.col("path").isNotNull()).orderBy("path").first()
        if done is None:
            path = f"{self.root}/{run}/{name}-{uuid.uuid4().hex}"
            build().write.parquet(path, partitionBy=split_by)
            self._enter(run, name, path)
        else:
            path = done["path"]
        return path

    def runs(self, name: str) -> dict[str, str]:
        """The folder of the table ``name`` by run, in the order of the runs' names."""
        entered = self._steps().where((F.col("step") == name) & F.col("path").isNotNull())
        return {r["run"]: r["path"] for r in entered.groupBy("run").agg(F.min("path").alias("path")).orderBy("run").collect()}

    def last(self, name: str, before: str | None = None) -> DataFrame | None:
        """The table ``name`` of the last run by name, or of the last one before the run ``before``."""
        entered = self._steps().where((F.col("step") == name) & F.col("path").isNotNull())
        if before is not None:
            entered = entered.where(F.col("run") < before)
        found = entered.orderBy(F.desc("run"), "path").first()
        return self.spark.read.parquet(found["path"]) if found else None

    def publish(self, run: str) -> None:
        """Make the tables of ``run`` the current version, unless they have been published before."""
        published = self._steps().where(F.col("published").isNotNull())
        if published.where(F.col("run") == run).isEmpty():
            last = published.agg(F.max("published")).first()[0] or 0
            self._enter(run, "publish", None, last + 1)

    def current_run(self) -> str | None:
        """The run whose tables are the current version."""
        last = self._steps().where(F.col("published").isNotNull()).orderBy(F.desc("published")).first()
        return last["run"] if last else None

    def previous_run(self, run: str) -> str | None:
        """The version that was current when ``run`` was published, or is current if it has not been."""
        published = self._steps().where(F.col("published").isNotNull())
        own = published.where(F.col("run") == run).first()
        if own:
            published = published.where(F.col("published") < own["published"])
        last = published.orderBy(F.desc("published")).first()
        return last["run"] if last else None

    def table(self, run: str, name: str) -> DataFrame:
        """A table that ``run`` has written."""
        def missing() -> DataFrame:
            raise LookupError(f"run {run} has no table {name}")

        return self.step(run, name, missing)
