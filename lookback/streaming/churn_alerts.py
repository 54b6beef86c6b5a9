"""One alert per user, on the first day on which a stored model finds a churn likely.

Users are scored once a day is over, for all of its rows, so alerts do not depend on how the stream
is cut into micro-batches. A day is over when a row of a later one arrives; ``close_last_day`` ends
the last one.

Rows are kept as counts: per user and type, how many events enter and leave the recent past on the
same days. A user's row count is thus bounded by days and types, and any number of days is scored in
one pass. ``<out_dir>/model`` holds the model, ``cells`` the counts of each micro-batch and ``alerts``
a folder for each time that days were closed. A repeated micro-batch replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lookback import session
from lookback.operators import features, history, models
from lookback.sources.events import normalize_event_table
from lookback.spec import LookbackSpec
from lookback.streaming import tables

DAY_MS = 86_400_000
THRESHOLD = 0.5
# received: day of arrival, null for rows from before the stream. From first_day on, the midnight that
# ends a day finds the row there and in the past; up to last_day it also finds it recent.
CELLS = "user_id string, event_type string, decision boolean, received bigint, first_day bigint, last_day bigint, n bigint, batch bigint"
ALERTS = "user_id string, alert_date date, n bigint, p_churn double"


def _cells(events: DataFrame, spec: LookbackSpec) -> DataFrame:
    received = F.floor(F.unix_seconds("received_at") / 86_400)
    past = F.ceil(F.col("t_ms") / DAY_MS) - 1
    recent = F.ceil((F.col("t_ms") + spec.horizon_ms) / DAY_MS) - 2
    keys = ["user_id", "event_type", "decision", "received", "first_day", "last_day"]
    return events.select(
        "user_id", "event_type", history.is_decision(spec).alias("decision"), received.alias("received"),
        F.greatest(received, past).alias("first_day"), recent.alias("last_day"),
    ).groupBy(keys).agg(F.count(F.lit(1)).alias("n"))


def prepare_churn_alerts(past: DataFrame, spec: LookbackSpec, out_dir: str) -> None:
    """Fit and store the model on the raw events from before the stream, and keep their counts."""
    events = normalize_event_table(past, keep=("received_at",))
    latest = session.materialize(history.latest_decision(events, spec))
    counts = session.materialize(features.event_counts(events, spec))
    for name, table in zip(("priors", "likelihoods"), models.naive_bayes_model(latest, counts)):
        table.write.parquet(f"{out_dir}/model/{name}")
    _cells(events, spec).withColumn("received", F.lit(None).cast("long")).write.parquet(f"{out_dir}/cells/batch=-1")
    session.discard(latest, counts)


def start_churn_alerts(
    stream: DataFrame, spec: LookbackSpec, out_dir: str, checkpoint: str, threshold: float = THRESHOLD, available_now: bool = True
) -> StreamingQuery:
    """Alert on a stream of raw events in order of ``received_at``, after ``prepare_churn_alerts``.

    Rows without a user, time or type are dropped. ``read_churn_alerts`` reads the alerts.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/cells/batch={batch_id}"
        _cells(normalize_event_table(batch, keep=("received_at",)), spec).write.mode("overwrite").parquet(folder)
        newest = batch.sparkSession.read.schema(CELLS).parquet(folder).agg(F.max("received")).first()[0]
        if newest is not None:
            _close_days(batch.sparkSession, out_dir, newest - 1, threshold)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).start()


def close_last_day(spark: SparkSession, out_dir: str, threshold: float = THRESHOLD) -> None:
    """Score the users of the last day received; call it when no further row of that day can come."""
    newest = spark.read.schema(CELLS).parquet(f"{out_dir}/cells").agg(F.max("received")).first()[0]
    if newest is not None:
        _close_days(spark, out_dir, newest, threshold)


def _close_days(spark: SparkSession, out_dir: str, through: int, threshold: float) -> None:
    """Append the alerts of all days up to ``through`` that are not closed yet."""
    closed = tables.latest_version(spark, f"{out_dir}/alerts")
    if closed is not None and closed >= through:
        return
    cells = spark.read.schema(CELLS).parquet(f"{out_dir}/cells")
    days = cells.filter((F.col("received") > (-1 if closed is None else closed)) & (F.col("received") <= through))
    days = days.select("user_id", F.col("received").alias("day")).distinct()
    days = days.join(read_churn_alerts(spark, out_dir).select("user_id"), "user_id", "left_anti")
    known = cells.join(days, "user_id").filter("first_day <= day").groupBy(F.struct("user_id", "day").alias("user_id"), "event_type").agg(
        F.sum(F.when(F.col("last_day") >= F.col("day"), F.col("n")).otherwise(0)).alias("n"), F.max("decision").alias("decided")
    )
    known = session.materialize(known)
    undecided = known.groupBy("user_id").agg(F.sum("n").alias("n"), F.max("decided").alias("decided")).filter("not decided")
    priors, likelihoods = (spark.read.parquet(f"{out_dir}/model/{name}") for name in ("priors", "likelihoods"))
    if priors.isEmpty():
        alerts = spark.createDataFrame([], ALERTS)
    else:
        asked = undecided.select("user_id", F.lit(None).cast("string").alias("decision_type"))
        scores = models.naive_bayes_scores(asked, known.filter("n > 0").select("user_id", "event_type", "n"), priors, likelihoods)
        likely = undecided.join(scores.filter(F.col("p_churn") >= threshold), "user_id")
        first = likely.groupBy("user_id.user_id").agg(F.min(F.struct("user_id.day", "n", "p_churn")).alias("first"))
        alerts = first.select("user_id", F.date_add(F.lit("1970-01-01").cast("date"), F.col("first.day").cast("int")).alias("alert_date"), "first.n", "first.p_churn")
    alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts/v={through}")
    session.discard(known)


def read_churn_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``user_id, alert_date, n, p_churn``: all alerts so far, one a user."""
    if tables.latest_version(spark, f"{out_dir}/alerts") is None:
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(f"{out_dir}/alerts").drop("v")
