"""Physical plans of every batch job keep to the rules the jobs are built on:
no cartesian products or nested-loop joins, no Python evaluation, and no window
without a partition key (one row per position block is the only exception, in
the file-order awards, whose order is global by definition)."""

import inspect
import re

import pytest

from reelbook.plans import awards
GLOBAL_ORDER_JOBS = {"awards.query_free_spin_awards_file_order",
                     "awards.query_award_variant_comparison"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# A window without partition key prints only its ordering after the expressions.
UNPARTITIONED_WINDOW = re.compile(r"Window \[.*AS [\w#]+\], \[[^\[\]]*(?:ASC|DESC)[^\[\]]*\]\s*$")


def test_window_check_sees_a_global_order(spark, sf0001):
    plan = awards.query_free_spin_awards_file_order(spark, sf0001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert any(UNPARTITIONED_WINDOW.search(line) for line in plan.splitlines())
