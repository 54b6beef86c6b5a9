"""Count how often late decisions move users' anchors, from a small stored state for each user.

A moved anchor changes all of a user's look-back, so these counts tell how much a stream of reports
has to read again. Rows are judged by periods of their arrival (a day by default), so the result does
not depend on how the stream is cut into micro-batches: the state of a user is the number of rows and
the latest decision of each period, and parts of a period from many micro-batches add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lookback.operators.history import is_decision
from lookback.sources.events import normalize_event_table
from lookback.spec import LookbackSpec

DAY_SECONDS = 86_400
PERIODS = "user_id string, period bigint, n bigint, latest struct<t_ms: bigint, event_type: string>"


def start_anchor_moves(
    stream: DataFrame, spec: LookbackSpec, table: str, checkpoint: str, period_seconds: int = DAY_SECONDS, available_now: bool = True
) -> StreamingQuery:
    """Keep the moves of each user's anchor current; read them with ``read_anchor_moves``.

    ``stream`` delivers raw events in order of ``received_at``. Rows without a user, time or type are
    dropped. Every task combines its rows before they are shuffled, so a user with a large share of
    all rows costs little more than others. A micro-batch stores the periods of the users it met in a
    folder of its own, which a repeated one replaces.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        events = normalize_event_table(batch, keep=("received_at",))
        period = F.floor(F.unix_seconds("received_at") / period_seconds).cast("long")
        periods = events.groupBy("user_id", period.alias("period")).agg(
            F.count(F.lit(1)).alias("n"), F.max(F.when(is_decision(spec), F.struct("t_ms", "event_type"))).alias("latest")
        )
        periods.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_anchor_moves(spark: SparkSession, table: str) -> DataFrame:
    """``user_id, moves, rows_reread`` of every user with a decision, as of the last micro-batch."""
    periods = spark.read.schema(PERIODS).parquet(table).groupBy("user_id", "period").agg(
        F.sum("n").alias("n"), F.max("latest").alias("latest")
    )
    # A user has one row for each period, however many events.
    so_far = Window.partitionBy("user_id").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("user_id").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    judged = periods.select(
        "user_id", "latest", F.sum("n").over(so_far).alias("received"), (F.col("latest") > F.max("latest").over(before)).alias("moved")
    )
    return judged.groupBy("user_id").agg(
        F.count(F.when(F.col("moved"), 1)).alias("moves"),
        F.coalesce(F.sum(F.when(F.col("moved"), F.col("received"))), F.lit(0)).alias("rows_reread"),
        F.count("latest").alias("_periods"),
    ).filter("_periods > 0").drop("_periods")
