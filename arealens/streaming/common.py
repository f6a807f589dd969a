"""Stream sources and the idempotent micro-batch log the stream jobs write to.

Each job pre-aggregates a micro-batch and writes it to ``<log>/batch_id=<n>``
with overwrite.  A batch replayed after a failure (same id, same input, as the
streaming checkpoint guarantees) replaces its own partition, so nothing is
applied twice; the maintained table is read by merging the log.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from arealens.session import job_dir


def _is_folder(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    at = sc._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int = 64 << 30) -> DataFrame:
    """Read the Parquet table ``{data_dir}/{name}.parquet`` as a file stream.

    The table is a folder of part files, to which more may be added, or one file.
    A micro-batch takes files up to ``bytes_per_trigger``.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", bytes_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    """Fixed folder for one job over one source, so a restart finds its checkpoint."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return job_dir(spark, job, tag)


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own log partition, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")


def read_log(spark: SparkSession, log_dir: str, schema: str, with_batch: bool = False) -> DataFrame:
    """All logged micro-batches (optionally with ``batch_id``), or an empty table before the first."""
    full = schema + (", batch_id INT" if with_batch else "")
    cols = spark.createDataFrame([], full).columns
    try:
        return spark.read.schema(full).parquet(log_dir).select(*cols)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full).select(*cols)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

