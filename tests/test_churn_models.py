"""Weekly backtests and scores of undecided users, against one model fitted per week or by hand."""

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import functions as F

from lookback.operators import features
from lookback.plans import jobs
from lookback.spec import LookbackSpec


def test_scores_are_stored_with_their_time(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    scores = jobs.score_undecided_users(spark, folder, out_dir=f"{tmp_path}/scores")
    undecided = {r.user_id for r in jobs.users_without_decision(spark, folder).collect()}
    assert {r.user_id for r in scores.collect()} == undecided
    stored = spark.read.parquet(f"{tmp_path}/scores/scores").select(F.unix_millis("as_of")).distinct().collect()
    assert [r[0] for r in stored] == [jobs._events(spark, folder).agg(F.max("t_ms")).first()[0]]
