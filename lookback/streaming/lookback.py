"""The look-back maintained continuously from a stream of events.

Late rows are never discarded: a late decision can move a user's anchor and
so replace all of that user's rows. Two kinds of state are kept:

* Latest decisions use Spark's own streaming aggregation (``max`` of a
  struct per user, update mode): one small state row per user, kept in the
  checkpoint, which combines late and early rows in any order.
* Totals and timelines are sums of small cells, one per user, type and bucket.
  Every micro-batch adds the cells of its own rows, measured against the known
  anchors, and keeps the rows in an event store. Only where a decision of the
  batch moves a user's anchor are that user's earlier rows read again; cells of
  an anchor that no longer holds are skipped by readers. Nothing is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lookback import session
from lookback.operators import features, history
from lookback.sources import events as event_source
from lookback.spec import LookbackSpec
from lookback.streaming import tables

LATEST_SCHEMA = "user_id string, decision_ms bigint, decision_type string"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_latest_decision(
    spark: SparkSession, stream: DataFrame, spec: LookbackSpec, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``user_id, decision_ms, decision_type`` current in a versioned table."""
    events = event_source.normalize_event_table(stream, "drop")
    latest = history.latest_decision(events, spec)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The batch comes out of the stream's state, which is to be read only once.
        stored = session.materialize(batch)
        tables.merge_version(spark, table, batch_id, stored, stored, "user_id", LATEST_SCHEMA)
        session.discard(stored)

    writer = latest.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def start_decision_reports(
    spark: SparkSession,
    stream: DataFrame,
    spec: LookbackSpec,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    buckets: int = 64,
) -> StreamingQuery:
    """Maintain totals and timelines from a stream of raw events; ``read_decision_reports`` reads them.

    ``<out_dir>/store`` holds user, time and type of the well-formed rows, partitioned by ``ub`` (user
    bucket) and then ``batch``; ``anchors`` and ``cells`` hold what each micro-batch added. A replayed
    micro-batch replaces its own folders, so restarts neither lose nor double-count rows.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = event_source.require_well_formed(batch, "drop").select(
            "user_id", "ts", "event_type", tables.user_bucket("user_id", buckets).alias("ub"), F.lit(batch_id).alias("batch")
        )
        # Rebalancing gives each folder few files, and many to one that holds most rows.
        _write_batch(rows.hint("rebalance", F.col("ub")), f"{out_dir}/store", "ub", "batch")
        # The stored rows are read back: each step then reads only the columns that it needs.
        own = f"{out_dir}/store/ub=*/batch={batch_id}"
        if not tables.matches(spark, own):
            return
        events = event_source.normalize_event_table(spark.read.schema(rows.drop("ub", "batch").schema).parquet(own), "drop")
        users = _merge_anchors(spark, events, spec, out_dir, batch_id)
        moved = users.filter("moved").drop("moved")
        _write_batch(moved.withColumn("batch", F.lit(batch_id)), f"{out_dir}/anchors", "batch")
        # Anchors that stay: the batch's own rows are added, a copy of the anchor as well.
        settled = history._history_rows(events, spec, users.filter("not moved").drop("moved"))
        cells = history.history_cells(settled, spec, whole=False)
        ubs = [r[0] for r in moved.select(tables.user_bucket("user_id", buckets)).distinct().collect()]
        if ubs:
            earlier = event_source.normalize_event_table(stored_events(spark, out_dir, ubs, batch_id), "drop")
            cells = cells.unionByName(history.history_cells(history._history_rows(earlier, spec, moved), spec))
        _write_batch(cells.withColumn("batch", F.lit(batch_id)), f"{out_dir}/cells", "batch")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


ANCHORS_SCHEMA = "user_id string, a_ms bigint, a_type string, a_eid bigint, batch bigint"
CELLS_SCHEMA = (
    "user_id string, decision_type string, decision_ms bigint, event_type string, bucket bigint, _last int, "
    "n bigint, _whi decimal(38,0), _wlo decimal(38,0), batch bigint"
)


def _write_batch(rows: DataFrame, path: str, *folders: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that micro-batches wrote there; none if there is no such folder yet."""
    if not tables.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _merge_anchors(spark: SparkSession, events: DataFrame, spec: LookbackSpec, out_dir: str, batch_id: int) -> DataFrame:
    """The anchors of the users in ``events`` after this batch, and whether it ``moved`` them."""
    # Only decisions are sorted for their latest; the users of the batch are found by hashing.
    latest = events.filter(history.is_decision(spec)).groupBy("user_id").agg(F.max(F.struct(F.col("t_ms").alias("t"), F.col("event_type").alias("type"))).alias("new"))
    touched = events.select("user_id").distinct().join(latest, "user_id", "left")
    known = _read_batches(spark, f"{out_dir}/anchors", ANCHORS_SCHEMA).filter(F.col("batch") < batch_id)
    known = known.groupBy("user_id").agg(F.max(F.struct(F.col("a_ms").alias("t"), F.col("a_type").alias("type"))).alias("old"))
    both = touched.join(known, "user_id", "left").withColumn("anchor", F.greatest("old", "new")).filter("anchor is not null")
    return session.materialize(both.select(
        "user_id", F.col("anchor.t").alias("a_ms"), F.col("anchor.type").alias("a_type"), F.lit(None).cast("bigint").alias("a_eid"),
        (~F.col("anchor").eqNullSafe(F.col("old"))).alias("moved"),
    ))


def stored_events(spark: SparkSession, out_dir: str, ubs: list[int], batch_id: int) -> DataFrame:
    """The stored rows of some user buckets up to a micro-batch; only their folders are listed and read."""
    store = f"{out_dir}/store"
    found = spark.read.option("basePath", store).parquet(*[f"{store}/ub={u}" for u in sorted(ubs)])
    return found.filter(F.col("batch") <= batch_id).drop("ub", "batch")


def read_decision_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """``user_id, event_type, n, weight, counts`` as of the last micro-batch."""
    anchors = _read_batches(spark, f"{out_dir}/anchors", ANCHORS_SCHEMA)
    current = anchors.groupBy("user_id").agg(F.max(F.struct("a_ms", "a_type")).alias("a")).select(
        "user_id", F.col("a.a_ms").alias("decision_ms"), F.col("a.a_type").alias("decision_type")
    )
    keys = ["user_id", "decision_ms", "decision_type"]
    cells = _read_batches(spark, f"{out_dir}/cells", CELLS_SCHEMA).join(current, keys, "left_semi")
    sums = cells.groupBy(*keys, "event_type", "bucket", "_last").agg(*[F.sum(c).alias(c) for c in ("n", "_whi", "_wlo")])
    return features.totals_and_counts(history.with_extent(sums))
