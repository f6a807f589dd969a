"""Session helpers: reading input tables and locating the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, stream checkpoints and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir`` (or the folder set through
    ``SparkContext.setCheckpointDir``). Only a session on one machine may do without:
    it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[.*\])?", sc.master):
        path = tempfile.mkdtemp(prefix="arealens-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder every executor can reach; "
            "arealens writes its tables and stream checkpoints below it."
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """Output root of one job below the work folder.

    With ``run`` left out the root is fixed per job, so a rerun replaces the
    previous outputs instead of adding to them.
    """
    base = f"{work_dir(spark)}/arealens/{job}"
    return f"{base}/{run}" if run else base


def input_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Fixed output root of one job over one input folder.

    Runs over the same input replace their outputs; runs over different
    inputs never touch each other's tables.
    """
    import hashlib

    return job_dir(spark, job, hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared work folder when nothing is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_dir(spark)}/arealens/_checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one intermediate feeds several parts of a plan (scalar
    subqueries, self-joins): later reads skip the lineage, and the data stays
    readable if an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below the work folder and read it back.

    For loops that feed each round's table into the next. A checkpoint hands on what Spark has
    inferred about its columns, which can double with every self-join; a written table starts afresh.
    """
    path = f"{work_dir(df.sparkSession)}/arealens/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
