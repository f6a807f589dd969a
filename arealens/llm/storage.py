"""Tables written half-way through a job, so that later steps never recompute them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from arealens.session import work_dir


def _new_path(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/arealens/llm/{name}-{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and return the written table.

    Cuts the lineage: the rows survive the loss of an executor, and values such
    as partition or row numbers stay what they were when they were written.
    """
    return _written(df, _new_path(df.sparkSession, name))


@contextmanager
def passing(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """The same for a table that is only needed inside a ``with`` block; its new folder is removed at the end."""
    spark = df.sparkSession
    path = _new_path(spark, name)
    try:
        yield _written(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query inside a ``with`` block as soon as the query has ended."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
