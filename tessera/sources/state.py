"""What a job remembers from one run to the next: marks, versions and where its last tables lie."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_path, path_exists


class JobState:
    """A log of finished runs in ``state_dir``, or in a new folder if there is none, so that the run is the first.

    A run writes its tables to ``path(name)`` and closes with ``record``. One that fails before that leaves nothing a
    later run would read: that one starts again from ``last``.
    """

    def __init__(self, spark: SparkSession, job: str, state_dir: str | None = None):
        self.spark = spark
        self.folder = state_dir.rstrip("/") if state_dir else fresh_path(spark, job)
        self._log = f"{self.folder}/runs"
        rows = spark.read.parquet(self._log).orderBy(F.desc("run")).limit(1).collect() if path_exists(spark, self._log) else []
        self.last: dict[str, Any] = rows[0].asDict() if rows else {}
        self.run = self.last.get("run", 0) + 1
        self._attempt = uuid.uuid4().hex[:8]

    def path(self, name: str) -> str:
        """Where this run writes a table."""
        return f"{self.folder}/{name}/{self.run}-{self._attempt}"

    def earlier(self, name: str) -> DataFrame | None:
        """A table of the last finished run."""
        return self.spark.read.parquet(f"{self.folder}/{name}/{self.last['run']}-{self.last['attempt']}") if self.last else None

    def record(self, values: DataFrame) -> DataFrame:
        """Closes the run with one row of values; returns the row as stored."""
        row = values.withColumns({"run": F.lit(self.run), "attempt": F.lit(self._attempt)})
        row.coalesce(1).write.mode("append").parquet(self._log)
        return self.spark.read.parquet(self._log).where(F.col("run") == self.run)
