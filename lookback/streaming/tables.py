"""Versioned result tables written by micro-batches.

Every micro-batch writes a complete new version ``<table>/v=<batch_id>`` and
never touches older ones, so a replayed batch (after a stop or a failure)
rewrites the same version from the same inputs: the sink is idempotent and
restarts neither lose nor repeat updates. Readers take the highest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            found.append(int(name[2:]))
    return sorted(found)


def exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(where)


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder has a name of this pattern."""
    where = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(where))


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    versions = [v for v in _versions(spark, table) if before is None or v < before]
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    v = latest_version(spark, table)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table.rstrip('/')}/v={v}")


def merge_version(
    spark: SparkSession, table: str, batch_id: int, fresh: DataFrame, touched: DataFrame, key: str, schema: str
) -> None:
    """Write version ``batch_id``: the previous version without ``touched`` keys, plus ``fresh``."""
    prev = latest_version(spark, table, before=batch_id)
    if prev is None:
        merged = fresh
    else:
        old = spark.read.parquet(f"{table.rstrip('/')}/v={prev}")
        merged = old.join(touched.select(key).distinct(), key, "left_anti").unionByName(fresh)
    merged.write.mode("overwrite").parquet(f"{table.rstrip('/')}/v={batch_id}")


def user_bucket(col: str = "user_id", buckets: int = 64):
    """A stable hash bucket of the user id, used to partition the event store."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")
