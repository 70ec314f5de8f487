"""Physical plans: no row-at-a-time Python evaluation anywhere, filters pushed to the scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from voxstar.plans import text_jobs, warehouse_jobs


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_facts_are_counted_by_date_before_they_meet_the_dates(spark, data_root):
    for job in (warehouse_jobs.rating_by_quarter, warehouse_jobs.weekly_rating_trend):
        plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
        assert plan.count("HashAggregate(keys=[DateID") == 2


def test_report_cutoff_reaches_the_scan(spark, data_root):
    plan = _plan(warehouse_jobs.top_positive_customers(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(FeedbackDate), GreaterThanOrEqual(FeedbackDate,2025-01-01)" in plan
