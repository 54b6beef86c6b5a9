"""Stream log files from a watched folder into an events table and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lookback.sources import logs


def start_log_ingest(
    spark: SparkSession,
    watched: str,
    events_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch ``watched`` for new text files and append their lines, parsed.

    The file source records processed files in ``checkpoint``, so a restart
    neither skips nor repeats a file. Each micro-batch writes its rows under
    ``batch=<id>`` in both outputs with overwrite, so a replayed batch
    replaces its own output instead of appending twice. The schema is fixed:
    one text column, nothing inferred.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.text(watched).select(logs.without_carriage_return("value").alias("value"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Files differ much in length, so their lines are dealt evenly before they are parsed.
        even = batch.repartition(spark.sparkContext.defaultParallelism)
        classified = logs.classify_lines(even).persist()
        try:
            classified.filter(F.col("reason").isNull()).select("user_id", "ts", "event_type", "payload").write.mode(
                "overwrite"
            ).parquet(f"{events_dir}/batch={batch_id}")
            classified.filter(F.col("reason").isNotNull()).select("value", "reason").write.mode("overwrite").parquet(
                f"{quarantine_dir}/batch={batch_id}"
            )
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
