"""Loading the warehouse tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import ensure_utc


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table. Projections and filters applied later reach the scan."""
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, root).job_postings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)


def describe_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """A data dictionary: one row per table column with position, type, nullability and comment.

    Built from schemas only (metadata on the driver, bounded by the column count).
    """
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString(), f.nullable, f.metadata.get("comment"))
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, nullable boolean, comment string")
