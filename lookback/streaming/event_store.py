"""An event store by event date that takes deliveries with late and repeated rows.

Every delivery writes one folder ``run=<number>-new`` with the rows that the store lacks, laid out by
``event_date``. A date that has come to consist of many such parts is rewritten as one part in a
folder ``run=<number>-all``, which stands for everything stored of that date up to then. So a date
has few files however often rows arrive for it, and dates without new rows are never touched.
Nothing is overwritten or deleted: a run that was cut off leaves a folder without Spark's success
mark, which readers ignore, and the repeated delivery adds what is missing. ``superseded_folders``
lists what may be removed once no reader uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructType

from lookback import session
from lookback.functions import utc_wall_clock
from lookback.sources.events import dedupe_events

#: Parts that a date may consist of before they are merged.
MOST_PARTS = 4


def date_parts(spark: SparkSession, store: str) -> tuple[dict[str, list[str]], list[str]]:
    """The folders that make up each date now, by date folder, and those that newer ones replace."""
    live: dict[str, list[str]] = {}
    replaced: list[str] = []
    for run in session.list_folder(spark, store):  # run numbers have leading zeros, so names sort by age
        inside = session.list_folder(spark, f"{store}/{run}") if run.startswith("run=") else []
        if "_SUCCESS" not in inside:
            continue
        for date in (name for name in inside if name.startswith("event_date=")):
            if run.endswith("-all"):
                replaced += live.pop(date, [])
            live.setdefault(date, []).append(f"{store}/{run}/{date}")
    return live, replaced


def superseded_folders(spark: SparkSession, store: str) -> list[str]:
    """Folders that no reader starting now would open."""
    return date_parts(spark, store)[1]


def _read(spark: SparkSession, store: str, folders: list[str], schema: StructType) -> DataFrame:
    full = StructType([*schema.fields]).add("run", StringType()).add("event_date", DateType())
    if not folders:
        return spark.createDataFrame([], full).drop("run")
    return spark.read.schema(full).option("basePath", store).parquet(*folders).drop("run")


def read_events(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """All stored events with the columns of ``schema`` and ``event_date``."""
    return _read(spark, store, [f for parts in date_parts(spark, store)[0].values() for f in parts], schema)


def _write(rows: DataFrame, store: str, kind: str) -> None:
    spark = rows.sparkSession
    runs = [name for name in session.list_folder(spark, store) if name.startswith("run=")]
    number = 1 + max((int(name[4:14]) for name in runs), default=0)
    # Rebalancing gives a date few files, and splits a date that most rows belong to.
    rows.hint("rebalance", F.col("event_date")).write.partitionBy("event_date").parquet(f"{store}/run={number:010d}-{kind}")


def merge_delivery(delivery: DataFrame, store: str, most_parts: int = MOST_PARTS) -> int:
    """Add the rows of ``delivery`` whose ``event_id`` the store lacks; returns their number.

    Copies of an event are whole-row copies, so they have one date, and only the dates in the
    delivery are searched. A row belongs to the UTC date of its ``ts``, a null ``ts`` to a null date.
    Null ids count as one id. Delivering rows again changes nothing.
    """
    spark, schema = delivery.sparkSession, delivery.schema
    date = F.to_date(utc_wall_clock("ts"))
    # The dates of a delivery are a few days; their folders are named as Spark names them.
    dates = {f"event_date={r[0] or '__HIVE_DEFAULT_PARTITION__'}" for r in delivery.select(date.cast("string")).distinct().collect()}
    live, _ = date_parts(spark, store)
    stored = _read(spark, store, [f for d in sorted(dates) for f in live.get(d, [])], schema).select("event_id")
    # Joined by plain equality, the rows stay where removing copies has put them. It never finds null ids.
    fresh = dedupe_events(delivery).join(stored, "event_id", "left_anti").select(*schema.names, date.alias("event_date"))
    if not stored.filter("event_id is null").isEmpty():
        fresh = fresh.filter("event_id is not null")
    fresh = session.materialize(fresh)
    added = session.row_count(fresh)
    if added:
        _write(fresh, store, "new")
        live, _ = date_parts(spark, store)
    crowded = [f for d in sorted(dates) if len(live.get(d, [])) > most_parts for f in live[d]]
    if crowded:
        _write(_read(spark, store, crowded, schema), store, "all")
    session.discard(fresh)
    return added


def start_event_store(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of a stream of events into ``store``; restarts repeat nothing."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: merge_delivery(batch, store) and None)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
