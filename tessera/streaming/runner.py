"""Running Structured Streaming jobs over replayable tables.

* :class:`TableStream` reads a table folder (or file) as a file stream and
  carries a control folder for an end-of-input marker: once the caller knows
  the input is complete, :meth:`TableStream.close` lands one marker row whose
  event time is far in the future, so the watermark passes every open window
  and append-mode results become final.  The marker is filtered out right
  after the watermark operator.
* :func:`drain` runs a query with ``availableNow`` (all available input, in
  as many micro-batches as the source limits allow) and stops.
* :func:`batch_folder_sink` is a ``foreachBatch`` sink for update-mode
  aggregates: each micro-batch overwrites its own ``batch=<id>`` folder, so a
  replayed batch rewrites the same rows instead of adding copies;
  :func:`latest_rows` reads the newest value per key.

Checkpoints and sinks live under the session's shared work folder.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from tessera.session import ensure_utc, fresh_path, path_exists

END_OF_INPUT = dt.datetime(2999, 1, 1)
FILE_MANAGER_CONF = "spark.sql.streaming.checkpointFileManagerClass"


def glob_of(root: str, name: str) -> str:
    """A glob naming one table; a file stream needs a folder or a glob, not a plain file path."""
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


class TableStream:
    """A table read as a stream, with an end-of-input control folder."""

    def __init__(
        self, spark: SparkSession, path: str, job: str, time_cols: Sequence[str], max_files_per_trigger: int | None = None,
        control: str | None = None,
    ):
        ensure_utc(spark)
        self.spark = spark
        self.path = path
        self.time_cols = list(time_cols)
        self.schema = spark.read.parquet(path).schema
        self.control = control or fresh_path(spark, job, "control")
        if not path_exists(spark, self.control):
            spark.createDataFrame([], self.schema).write.parquet(self.control)
        self.max_files = max_files_per_trigger

    def _reader(self):
        r = self.spark.readStream.schema(self.schema)
        if self.max_files:
            r = r.option("maxFilesPerTrigger", self.max_files)
        return r

    def frame(self, with_control: bool = True) -> DataFrame:
        data = self._reader().parquet(self.path)
        if not with_control:
            return data
        return data.unionByName(self.spark.readStream.schema(self.schema).parquet(self.control))

    def close(self) -> None:
        """Declare the input complete: land the end-of-input marker row."""
        row = tuple(END_OF_INPUT if f.name in self.time_cols else None for f in self.schema.fields)
        self.spark.createDataFrame([row], self.schema).write.mode("append").parquet(self.control)


def stream_location(spark: SparkSession, job: str, part: str, state_dir: str | None) -> str:
    """Where a stream job keeps one of its folders: under ``state_dir`` when the caller gives one
    (so a rerun resumes from the same checkpoint and sink), else a fresh folder for this run."""
    return f"{state_dir.rstrip('/')}/{part}" if state_dir else fresh_path(spark, job, part)


def real_rows(event_time: str, condition: Column | None = None) -> Column:
    """Filter that drops the end-of-input marker (and applies ``condition``).

    It is one expression over the event-time column, so the optimizer keeps
    it above the watermark operator and the marker still moves the watermark.
    """
    keep = F.col(event_time) < F.lit(END_OF_INPUT)
    cond = keep if condition is None else F.when(keep, condition)
    return F.coalesce(cond, F.lit(False))


def drain(df: DataFrame, checkpoint: str, sink: str | None = None, mode: str = "append",
          foreach: Callable[[DataFrame, int], None] | None = None) -> None:
    """Process everything available, then stop; failures propagate."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    w = w.foreachBatch(foreach) if foreach is not None else w.format("parquet").option("path", sink)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


@contextmanager
def quick_local_checkpoints(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Streams started inside write checkpoints on a local disk without a system process for every file; on other
    stores nothing changes."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    local = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"
    before = spark.conf.get(FILE_MANAGER_CONF, None)
    if not local or before:
        yield
        return
    spark.conf.set(FILE_MANAGER_CONF, "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager")
    try:
        yield
    finally:
        spark.conf.unset(FILE_MANAGER_CONF)


def batch_folder_sink(sink: str, shape: Callable[[DataFrame], DataFrame] = lambda d: d) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: the rows of micro-batch ``id`` overwrite ``<sink>/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def count_sink(sink: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that keeps only the number of rows: ``<sink>/<id>.json`` with ``batch`` and ``rows``.

    A small file written by the driver takes a fraction of the time of a table write, which counts with thousands of
    micro-batches. A replayed batch replaces its file.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        context = batch.sparkSession.sparkContext
        place = context._jvm.org.apache.hadoop.fs.Path(f"{sink}/{batch_id}.json")
        record = json.dumps({"batch": batch_id, "rows": batch.count()})
        out = place.getFileSystem(context._jsc.hadoopConfiguration()).create(place, True)
        try:
            out.write(bytearray(record.encode()))
        finally:
            out.close()

    return write


def distinct_sink(
    sink: str, keys: Sequence[str], time: str, shape: Callable[[DataFrame], DataFrame] = lambda d: d
) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer that stores each key once, in whatever order rows arrive.

    Rows of a micro-batch whose key another batch has stored are left out; ``shape`` then works on the new rows. Copies
    of a row are equal, so they share the UTC day of ``time``: the keys are stored in the order of days, and a batch reads
    only files that hold its own. No state grows with the stream, and no row is too late.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_day", F.to_date(time)).dropDuplicates(list(keys)).persist()
        earlier = stored_days(batch.sparkSession, f"{sink}/keys", rows.select(*keys).schema, "_day", [r[0] for r in rows.select("_day").distinct().collect()])
        fresh = rows.join(earlier.where(F.col("batch") != batch_id).select(*keys), list(keys), "left_anti")
        shape(fresh.select(*batch.columns)).write.mode("overwrite").parquet(f"{sink}/rows/batch={batch_id}")
        fresh.select(*keys, "_day").sort("_day").write.mode("overwrite").parquet(f"{sink}/keys/batch={batch_id}")
        rows.unpersist()

    return write


def stored_days(spark: SparkSession, path: str, schema: StructType, day: str, days: Sequence[dt.date]) -> DataFrame:
    """Rows of the given days from a store in folders ``batch=<id>``, sorted by day; none if nothing is stored yet."""
    schema = StructType([*schema.fields, StructField(day, DateType()), StructField("batch", IntegerType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col(day).isin(list(days)))


def latest_rows(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """Newest emitted value per key from a batch-folder sink."""
    df = spark.read.parquet(sink)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch")
