"""Tests that compare every plan that has an exact result with an independent reference SQL query."""

import pytest

from blocktime.plans import (
    audits,
    audits_sql,
    batch,
    batch_sql,
    reports,
    reports_sql,
    stages,
    stages_sql,
    streams,
    streams_sql,
)
from blocktime.plans.catalog import discover_plans
from tests.builders import values
from tests.comparison import assert_same_rows, run_sql

SQL_MODULES = {
    batch: batch_sql,
    streams: streams_sql,
    audits: audits_sql,
    reports: reports_sql,
    stages: stages_sql,
}

CASES = {
    name: (plan, getattr(sql_module, name.upper()))
    for module, sql_module in SQL_MODULES.items()
    for name, plan in discover_plans(module).items()
    if hasattr(sql_module, name.upper())
}


@pytest.mark.parametrize("case", CASES)
def test_plan_matches_reference_sql(side_by_side, medium_dir, case):
    actual = side_by_side(
        lambda session, name: CASES[name][0](session, medium_dir).toArrow(), case
    )
    expected = run_sql(CASES[case][1], medium_dir)
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


def test_sort_events_returns_ordered_rows(spark, medium_dir):
    actual = values(
        stages.sort_events(spark, medium_dir), "notify_time", "event_type", "event_data"
    )
    assert actual == sorted(actual)
