"""Ranks must not depend on how a sample happens to cut range partitions."""

import datetime as dt

from pyspark.sql import functions as F

from lookback.functions import format_log_time, parse_log_time
from lookback.operators import history


def test_ordering_events_keeps_every_row_without_exchange_reuse(spark):
    events = spark.range(80_000).select(
        F.concat(F.lit("u"), F.col("id") % 7).alias("user_id"),
        F.xxhash64("id").alias("t_ms"),
        F.lit("Call").alias("event_type"),
        F.sha1(F.col("id").cast("string")).alias("payload"),
    )
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ordered = history.order_user_events(events, ("Churn",)).groupBy("user_id").agg(
            F.count("*").alias("rows"), F.count_distinct("recency_rank").alias("ranks"), F.max("recency_rank").alias("last")
        )
        found = ordered.collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sum(r.rows for r in found) == 80_000 and all(r.rows == r.ranks == r.last for r in found)


def test_decisions_at_one_instant_lose_exactly_one_row(spark):
    rows = [("a", 5, "Churn", "x"), ("a", 5, "Churn", "y"), ("a", 1, "Call", "z")]
    events = spark.createDataFrame(rows, "user_id string, t_ms long, event_type string, payload string")
    assert history.history_before_decision(events, ("Churn",)).count() == 2


def test_log_times_ignore_the_session_zone_and_trailing_returns(spark):
    skipped = dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc)  # does not exist in New York
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shown = spark.range(1).select(format_log_time(F.timestamp_micros(F.lit(int(skipped.timestamp() * 1_000_000))))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shown == "03/08/2026 02:30:00"
    assert spark.range(1).select(parse_log_time(F.lit("01/05/2026 09:03:07\r"))).first()[0] is None
