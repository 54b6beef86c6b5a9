"""Rows with a null user, time or type fail the run when asked, before anything is written."""

import os
import tempfile

import pytest

from lookback.plans import jobs


def test_validation_can_fail_the_run(spark, data_dir):
    odd = f"{data_dir}/odd"
    counts = {r.problem: r.n for r in jobs.validate_event_table(spark, odd).collect()}
    assert counts["null_user_id"] > 0 and counts["repeated_row"] > 0
    with pytest.raises(ValueError):
        jobs.validate_event_table(spark, odd, fail_on_nulls=True)
