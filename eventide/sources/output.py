"""Writing job outputs without destroying anything.

Plain outputs are written with Spark's default mode, which refuses to
write into an existing path.  Outputs that a job writes once per
micro-batch or per table version (folders named by the batch id or version
inside the job's own output folder) go through ``write_once``: a folder
that already holds Spark's ``_SUCCESS`` marker was committed by an earlier
attempt and is left as it is (the job's outputs are deterministic, so the
retry would write the same rows); a folder without the marker is a partial
attempt of the same job and is rewritten.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_once(df: DataFrame, path: str, fmt: str = "parquet",
               partition_by: Sequence[str] = (), **options) -> bool:
    """Write ``df`` to the job-owned folder ``path`` unless an earlier attempt
    committed it; returns whether anything was written."""
    spark = df.sparkSession
    if is_committed(spark, path):
        return False
    writer = df.write.mode("overwrite" if exists(spark, path) else "errorifexists")
    for k, v in options.items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return True
