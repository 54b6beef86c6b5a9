"""A per-user profile table kept current by rewriting only the parts with changed users.

Users are dealt to buckets by a hash of their id. Each run writes a folder ``run=<number>-<attempt>``
with the buckets that hold a touched user: those users are recomputed from all of their rows (a late
decision can move the anchor, so the whole profile changes), and the bucket's other users are carried
over. The newest complete folder of a bucket counts, so untouched buckets keep their files. A run that
was cut off leaves a folder without Spark's success mark, which readers ignore; a run that is complete
is not done again. ``_runs`` records the ``received_at`` that each run reached.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback import session
from lookback.operators import features
from lookback.operators.history import attach_anchors
from lookback.sources import events as event_source
from lookback.spec import LookbackSpec

#: Buckets of a table, the same for all of its runs. A bucket is the least that a run rewrites.
BUCKETS = 64

PROFILES = (
    f"user_id string, decision_type string, decision_ms bigint, totals {features.PROFILE_TOTALS_TYPE}, "
    f"timeline {features.PROFILE_TIMELINE_TYPE}"
)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")


def bucket_folders(spark: SparkSession, table: str, run: int | None = None) -> dict[int, str]:
    """The folder that holds each bucket now, or after ``run``."""
    live: dict[int, str] = {}
    for name in session.list_folder(spark, table):  # numbers have leading zeros, so names sort by age
        if not name.startswith("run=") or run is not None and int(name[4:14]) > run:
            continue
        inside = session.list_folder(spark, f"{table}/{name}")
        if "_SUCCESS" in inside:
            live |= {int(b[7:]): f"{table}/{name}/{b}" for b in inside if b.startswith("bucket=")}
    return live


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(PROFILES).parquet(*folders) if folders else spark.createDataFrame([], PROFILES)


def read_profiles(spark: SparkSession, table: str, run: int | None = None) -> DataFrame:
    """One row per user, as of the last complete run or of ``run``."""
    return _read(spark, list(bucket_folders(spark, table, run).values()))


def _attempts(spark: SparkSession, folder: str, run: int) -> tuple[str, bool]:
    """A new name for this run in ``folder``, and whether an earlier attempt is complete."""
    own = [name for name in session.list_folder(spark, folder) if name.startswith(f"run={run:010d}-")]
    return f"{folder}/run={run:010d}-{len(own):03d}", any("_SUCCESS" in session.list_folder(spark, f"{folder}/{name}") for name in own)


def _write_run(profiles: DataFrame, table: str, run: int, buckets: int) -> None:
    target, _ = _attempts(profiles.sparkSession, table, run)
    placed = profiles.withColumn("bucket", _bucket(buckets)).hint("rebalance", F.col("bucket"))
    placed.write.partitionBy("bucket").parquet(target)


def _log_run(spark: SparkSession, table: str, run: int, reached) -> None:
    target, done = _attempts(spark, f"{table}/_runs", run)
    if not done:
        record = json.dumps({"run": run, "received_at_reached": str(reached)})
        spark.createDataFrame([(record,)], "value string").coalesce(1).write.text(target)


def build_profiles(raw_events: DataFrame, spec: LookbackSpec, table: str, reached, buckets: int = BUCKETS) -> None:
    """Run 1: profiles of every user in ``raw_events``."""
    spark = raw_events.sparkSession
    if not _attempts(spark, table, 1)[1]:
        _write_run(features.user_profiles(event_source.normalize_event_table(raw_events), spec), table, 1, buckets)
    _log_run(spark, table, 1, reached)


def merge_profiles(raw_events: DataFrame, spec: LookbackSpec, table: str, since, reached, run: int, buckets: int = BUCKETS) -> None:
    """Later runs: recompute users with a row received at or after ``since``.

    ``raw_events`` holds every row up to ``reached``. Changed users are replaced and new ones inserted.
    """
    spark = raw_events.sparkSession
    if not _attempts(spark, table, run)[1]:
        recent = raw_events.filter((F.col("received_at") >= F.lit(since)) & F.col("user_id").isNotNull())
        touched = session.materialize(recent.select("user_id").distinct())
        # The touched users' rows, joined without a skewed task for a heavy user.
        events = event_source.normalize_event_table(attach_anchors(raw_events, touched))
        fresh = features.user_profiles(events, spec)
        stored = bucket_folders(spark, table, run - 1)
        rewritten = {r[0] for r in touched.select(_bucket(buckets)).distinct().collect()}
        kept = _read(spark, [stored[b] for b in sorted(rewritten) if b in stored]).join(touched, "user_id", "left_anti")
        _write_run(kept.unionByName(fresh), table, run, buckets)
        session.discard(touched)
    _log_run(spark, table, run, reached)


def upsert_user_profiles(raw_events: DataFrame, spec: LookbackSpec, table: str, cutoff=None) -> DataFrame:
    """Two runs split at ``cutoff`` on ``received_at`` (default: its median); returns the merged table."""
    spark = raw_events.sparkSession
    if cutoff is None:
        cutoff = raw_events.agg(F.percentile_approx("received_at", 0.5, 10000).alias("c")).first()["c"]
    build_profiles(raw_events.filter(F.col("received_at") < F.lit(cutoff)), spec, table, cutoff)
    reached = raw_events.agg(F.max("received_at").alias("m")).first()["m"]
    merge_profiles(raw_events, spec, table, cutoff, reached, 2)
    return read_profiles(spark, table)


def upsert_user_profiles_job(spark, folder, spec_id: int = 2, out_dir: str | None = None) -> DataFrame:
    """The two-run merge over ``user_events`` with the default spec."""
    from lookback.plans.jobs import _spec, _table

    table = out_dir or session.fresh_dir(spark, "user_profiles")
    return upsert_user_profiles(_table(spark, folder, "user_events"), _spec(spark, folder, spec_id), table)
