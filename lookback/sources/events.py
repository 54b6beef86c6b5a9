"""The typed event table: mapping, validation and de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback.functions import epoch_millis

REQUIRED = ("user_id", "ts", "event_type")


def read_table(spark, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _malformed(cols=REQUIRED) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def require_well_formed(df: DataFrame, on_malformed: str = "drop", cols=REQUIRED) -> DataFrame:
    """Drop rows with a null in ``cols``, or fail the job on the first one.

    The check sits inside the filter, so the optimizer cannot prune it.
    """
    if on_malformed == "drop":
        return df.filter(~_malformed(cols))
    if on_malformed == "fail":
        return df.filter(
            F.when(_malformed(cols), F.raise_error(F.lit(f"malformed row: null in one of {', '.join(cols)}")))
            .otherwise(F.lit(True))
        )
    raise ValueError("on_malformed must be 'drop' or 'fail'")


def normalize_event_table(events: DataFrame, on_malformed: str = "drop", keep=()) -> DataFrame:
    """Map a typed event table onto the look-back's event schema.

    ``event_id, user_id, event_type, payload, t_ms``, with ``t_ms`` the event
    time in whole milliseconds, rounded down. Rows with a null user, time or
    type are malformed. Repeated rows are kept. ``keep`` names more columns
    to carry along.
    """
    ok = require_well_formed(events, on_malformed)
    cols = [c for c in ("event_id", "user_id", "event_type", "payload") if c in events.columns]
    extra = [c for c in keep if c not in cols]
    return ok.select(*cols, *extra, epoch_millis("ts", events.schema["ts"].dataType).alias("t_ms"))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per distinct ``event_id``; redelivered copies are identical, any one is kept.

    ``dropDuplicates`` combines map-side, so a heavily repeated id costs one
    row per map task before the shuffle.
    """
    return events.dropDuplicates(["event_id"])


def duplicate_event_audit(events: DataFrame) -> DataFrame:
    """``event_id, user_id, copies`` for every id delivered more than once."""
    return (
        events.groupBy("event_id")
        .agg(F.first("user_id", ignorenulls=True).alias("user_id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def validate_event_table(events: DataFrame, fail_on_nulls: bool = False) -> DataFrame:
    """Count the rows breaking each input rule: ``problem, n`` (five rows, always).

    ``repeated_row`` counts every row beyond the first of a group of rows that
    are equal in all columns. With ``fail_on_nulls`` the job fails when any
    null user, time or type exists.
    """
    flags = events.select(
        F.col("user_id").isNull().cast("long").alias("null_user_id"),
        F.col("ts").isNull().cast("long").alias("null_ts"),
        F.col("event_type").isNull().cast("long").alias("null_event_type"),
        F.coalesce((F.col("received_at") < F.col("ts")), F.lit(False)).cast("long").alias("arrived_before_event"),
    ).agg(*[F.sum(c).alias(c) for c in ("null_user_id", "null_ts", "null_event_type", "arrived_before_event")])
    repeated = (
        events.groupBy(*events.columns)
        .agg(F.count(F.lit(1)).alias("_c"))
        .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("repeated_row"))
    )
    counts = {**flags.first().asDict(), **repeated.first().asDict()}
    names = ["null_user_id", "null_ts", "null_event_type", "repeated_row", "arrived_before_event"]
    rows = [(n, int(counts[n] or 0)) for n in names]
    if fail_on_nulls and any(v for n, v in rows if n.startswith("null_")):
        raise ValueError(f"event table has rows with a null user, time or type: {dict(rows)}")
    return events.sparkSession.createDataFrame(rows, "problem string, n bigint")
