"""Models and estimates against brute-force computations on the same rows."""

import math

import pytest
from pyspark.sql import functions as F
from lookback.plans import jobs


def test_naive_bayes_matches_direct_formula(spark, sf001):
    scored = {r.user_id: (r.label, r.p_churn) for r in jobs.churn_naive_bayes(spark, sf001).collect()}
    latest = {r.user_id: r.decision_type for r in jobs.latest_decision(spark, sf001).collect()}
    counts = [(r.user_id, r.event_type, r.n) for r in jobs.event_counts(spark, sf001).collect()]
    counts = [c for c in counts if c[0] in latest]
    classes = sorted(set(latest.values()))
    vocab = sorted({t for _, t, _ in counts})
    prior = {c: math.log(sum(1 for v in latest.values() if v == c) / len(latest)) for c in classes}
    n_ct = {(c, t): 0 for c in classes for t in vocab}
    for u, t, n in counts:
        n_ct[(latest[u], t)] += n
    n_c = {c: sum(n_ct[(c, t)] for t in vocab) for c in classes}
    loglik = {(c, t): math.log((n_ct[(c, t)] + 1) / (n_c[c] + len(vocab))) for c in classes for t in vocab}
    per_user = {u: [] for u in latest}
    for u, t, n in counts:
        per_user[u].append((t, n))
    assert set(scored) == set(latest)
    for u, label in latest.items():
        s = {c: prior[c] + sum(n * loglik[(c, t)] for t, n in per_user[u]) for c in classes}
        m = max(s.values())
        p = math.exp(s["Churn"] - m) / sum(math.exp(v - m) for v in s.values()) if "Churn" in s else 0.0
        assert scored[u][0] == label
        assert math.isclose(scored[u][1], p, rel_tol=1e-9, abs_tol=1e-12)


def test_absorption_probabilities_sum_to_one(spark, sf001):
    rows = jobs.churn_absorption_probability(spark, sf001).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.p_churn <= 1.0
        assert math.isclose(r.p_churn + r.p_renew, 1.0, abs_tol=1e-9)


def test_estimates_within_their_bounds(spark, sf001):
    kept = jobs.kept_history(spark, sf001)
    exact = {r.event_type: r.u for r in kept.groupBy("event_type").agg(F.countDistinct("user_id").alias("u")).collect()}
    est = {r.event_type: r.users_est for r in jobs.approx_distinct_users_per_type(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] and est[t] >= 1 for t in exact)
    gaps = {}
    for r in kept.select("event_type", "gap_ms").collect():
        gaps.setdefault(r.event_type, []).append(r.gap_ms)
    for r in jobs.approx_gap_quantiles(spark, sf001).collect():
        g = gaps[r.event_type]
        n = len(g)
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert sum(1 for x in g if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in g if x < v) <= (q + 0.01) * n
