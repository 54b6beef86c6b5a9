"""Small helpers around the caller's SparkSession.

The library never creates or configures a session; it only reads settings.
Two of them tune the anchor join (see ``operators.history.attach_anchors``):

``lookback.anchors.broadcastRows``
    Largest number of anchors (one per deciding user) that is broadcast to
    the event scan. Above it the join shuffles, salting heavy users.
``lookback.anchors.heavyUserRows``
    Rows per user above which a user's events are spread over several join
    tasks; also the number of rows each of those tasks receives at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BROADCAST_ROWS_KEY = "lookback.anchors.broadcastRows"
HEAVY_USER_ROWS_KEY = "lookback.anchors.heavyUserRows"
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_HEAVY_USER_ROWS = 4_000_000


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return default if value in (None, "") else int(value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name: use a
        # scratch folder of its own. On a cluster the folder must be configured.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lookback-checkpoints-"))
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The frame is written as a Parquet table in the session's shared
    checkpoint folder and read back, so the result survives the loss of
    executors, is computed by a single columnar write (a reliable RDD
    checkpoint would compute it twice and serialize rows), and later plans
    see its real size. A cluster session without a checkpoint folder is an
    error. Pass the result to ``discard`` once nothing needs it any more.
    """
    import uuid

    if getattr(df, "_lookback_materialized", False):
        return df
    base = checkpoint_dir(df.sparkSession)
    if base is None:
        raise ValueError(
            "no folder for intermediate tables; set spark.checkpoint.dir (or "
            "SparkContext.setCheckpointDir) to a folder that all executors share"
        )
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    path = f"{base.rstrip('/')}/lookback-tables/{uuid.uuid4().hex}"
    # The row count is gathered during the write, so knowing it costs no job.
    observed = Observation(f"rows-{uuid.uuid4().hex}")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    done = df.sparkSession.read.schema(df.schema).parquet(path)  # finding the schema would cost a job
    done._lookback_materialized = True
    done._lookback_path = path
    done._lookback_rows = observed.get["rows"]
    return done


def discard(*frames: DataFrame) -> None:
    """Delete the tables that ``materialize`` stored for these frames in this run."""
    for df in frames:
        path = df.__dict__.pop("_lookback_path", None)
        if path is not None:
            where = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(where, True)


def row_count(df: DataFrame) -> int:
    """Rows of ``df``; free for frames returned by ``materialize``."""
    known = getattr(df, "_lookback_rows", None)
    return int(known) if known is not None else df.count()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, sorted; none if there is no such folder."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if ``path`` exists."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(where):
        raise FileExistsError(f"output folder exists: {path}")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's output, under the shared checkpoint folder."""
    import uuid

    base = checkpoint_dir(spark)
    if base is None:
        raise ValueError(
            "no output folder given and no checkpoint folder set; set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a shared folder, or pass out_dir"
        )
    return f"{base.rstrip('/')}/lookback-runs/{name}-{uuid.uuid4().hex}"
