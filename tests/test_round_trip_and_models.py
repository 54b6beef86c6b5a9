"""The synthetic round trip is exact; the classifier beats chance on held-out users."""

import tempfile

from pyspark.sql import functions as F

from lookback.operators import features
from lookback.plans import jobs


def test_classifier_beats_chance_on_held_out_users(spark, sf001):
    scored = jobs.churn_classifier(spark, sf001).filter(F.col("split") == "test").collect()
    pos = [r.p_churn for r in scored if r.label == "Churn"]
    neg = [r.p_churn for r in scored if r.label != "Churn"]
    assert pos and neg
    # Area under the ROC curve by counting ordered pairs.
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) > 0.6


def test_clusters_are_stable_and_cover_deciders(spark, sf001):
    first = {r.user_id: r.cluster for r in jobs.user_timeline_clusters(spark, sf001).collect()}
    again = {r.user_id: r.cluster for r in jobs.user_timeline_clusters(spark, sf001).collect()}
    assert first == again
    assert set(first.values()) <= set(range(4)) and len(set(first.values())) > 1
    kept_users = {r.user_id for r in jobs.event_weights(spark, sf001).select("user_id").distinct().collect()}
    assert set(first) == kept_users
