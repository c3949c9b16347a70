"""Session settings and the shared work folder for jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC_CONF = "spark.sql.session.timeZone"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(UTC_CONF, "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All calendar logic in the library is UTC; pin the session time zone."""
    if spark.conf.get(UTC_CONF, None) != "UTC":
        spark.conf.set(UTC_CONF, "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir`` (the cluster's shared storage).  Only a
    local-mode session without that setting gets a fresh folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jsc = spark.sparkContext._jsc  # the context's own checkpoint setting
        opt = jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name shared storage on a cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root


def fresh_path(spark: SparkSession, job: str, part: str = "") -> str:
    """A new, never-used location under the work root for one run of a job."""
    base = work_root(spark).rstrip("/")
    run = uuid.uuid4().hex[:12]
    path = f"{base}/tessera/{job}/{run}"
    return f"{path}/{part}" if part else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Writes a table to a new location under the work root and reads it back, which cuts its lineage."""
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
