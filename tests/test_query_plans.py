"""Tests for physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from shelfpulse.jobs import JOBS
from tests.comparison import get_physical_plan

SINGLE_SCAN_JOBS = [
    "rollup_all",
    "rollup_brand_line_folded",
    "top_lines_per_month",
    "sales_subtotals",
    "line_month_growth",
    "brand_year_to_date",
    "line_year_pivot",
    "brand_moving_average",
    "sales_gaps",
    "unusual_sales_days",
    "late_sales_report",
    "brand_demand_smoothing",
]
JOBS_WITH_JOINS = [
    "sales_catalog_check",
    "line_search",
    "post_enrich",
    "line_top_hashtags",
    "line_audience",
    "approx_audience_overlap",
    "line_buzz_and_sales",
    "buzz_sales_correlation",
    "buzz_peak_uplift",
]


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: get_physical_plan(JOBS[name](spark, small_dir))


def steps(plan: str) -> list[str]:
    """Return the operator names in a physical plan, ordered bottom-up from the scans."""
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS)
def test_sales_are_scanned_once_and_aggregated_before_first_shuffle(plan_of, name):
    operators = steps(plan_of(name))
    assert operators.count("Scan") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_all_joins_are_equi_joins(plan_of, large_table_plans, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        steps(plan_of(name))
    )


def test_rollup_all_aggregates_before_expand(plan_of):
    operators = steps(plan_of("rollup_all"))
    assert operators.index("Expand") > operators.index("Exchange")


def test_top_line_pushes_down_month_filter_and_prunes_columns(plan_of):
    plan = plan_of("top_line")
    assert "GreaterThanOrEqual(sold_at,2019-12-01T00:00)" in plan
    assert "LessThan(sold_at,2020-01-01T00:00)" in plan
    assert "ReadSchema: struct<line:string,sold_at:timestamp_ntz,qty:bigint>" in plan


def test_post_search_pushes_down_filter_and_limits_before_window(plan_of):
    plan = plan_of("post_search")
    assert "EqualTo(lang,pt-br)" in plan
    assert steps(plan).index("TakeOrderedAndProject") < steps(plan).index("Window")


def test_rankings_apply_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of("top_lines_per_month"))


def test_enrichment_shuffles_each_side_once(plan_of, large_table_plans):
    assert steps(plan_of("post_enrich")).count("Exchange") == 2


def test_quantiles_use_single_shuffle(plan_of):
    assert steps(plan_of("approx_qty_quantiles")).count("Exchange") == 1
