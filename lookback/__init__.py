"""lookback: what users did before a decision, as Spark DataFrame jobs.

Given an event table or a text log, the library finds each user's latest
decision (a churn, a renewal, ...), measures every earlier event against it and
produces per-event-type counts, age-weighted scores and zero-filled timelines.
Every operator is a DataFrame-to-DataFrame function that composes with
``DataFrame.transform``; the heavy lifting stays inside Spark's JVM engine.
"""

from lookback.spec import LookbackSpec, parse_decision_types

__all__ = ["LookbackSpec", "parse_decision_types"]
