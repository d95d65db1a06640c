"""Intermediate tables on shared storage that survive executor loss and are deleted after use."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from demandlab.session import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """A temporary directory for one operator's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "steps")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table that stays readable until the context exits."""
        return _write(rows, f"{self._folder}/{uuid.uuid4().hex}")


def materialize_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table that stays readable for the lifetime of the application."""
    return _write(rows, new_scratch_path(rows.sparkSession, "table"))


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table that grows with the corpus is not broadcast.

    Spark estimates table size from file size, but ids are many times larger in memory than on disk.
    """
    return rows.hint("merge")


def _write(rows: DataFrame, folder: str) -> DataFrame:
    """Write to Parquet and read back. This truncates the lineage, so shuffle files are released."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder)
