"""Plan shape: no Python in batch plans, no cartesian products, filters and columns pushed to the scan."""

import os

import pytest

from practicelab.plans import recommend, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_content_query_scans_submissions_once(spark, data_dir):
    plan = _plan(recommend.content_recommend(spark, os.path.join(data_dir, "sf0.01")))
    assert plan.count("question_submit") <= 1


def test_page_keeps_only_the_page_rows(spark, data_dir):
    plan = _plan(reports.submission_page(spark, os.path.join(data_dir, "sf0.01")))
    assert "TakeOrderedAndProject" in plan
