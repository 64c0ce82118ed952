"""Physical plans keep the work JVM-side, pruned, and free of unbounded shuffles."""

import re

import pytest

from tabsmith.jobs import epidemic, loans, passengers, requests

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    epidemic.national_summary, epidemic.latest_vaccination_per_region,
    epidemic.rolling_week_new_cases, loans.applicant_features, loans.score_loan_requests,
    passengers.passenger_features, passengers.score_survival_requests,
    requests.request_rejections_by_day,
], ids=lambda j: j.__name__)
def test_no_python_in_query_plans(spark, small_dir, job):
    plan = physical(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical(epidemic.coerce_count_text(spark, small_dir))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<Sno:bigint,Cured:string,Deaths:string>"


def test_latest_per_region_uses_hash_aggregates(spark, small_dir):
    plan = physical(epidemic.latest_testing_per_region(spark, small_dir))
    assert "partial_max_by" in plan and "Window" not in plan
    assert "SortAggregate" not in plan


def test_risk_maps_are_broadcast(spark, small_dir):
    plan = physical(loans.target_encode_scoring(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_nested_loop_joins_only_meet_single_rows(spark, small_dir):
    # The one-row side of each cross join is a global aggregate (no grouping keys).
    plan = physical(loans.applicant_features(spark, small_dir))
    assert "CartesianProduct" not in plan
    for block in re.findall(r"BroadcastNestedLoopJoin.*?(?=\n\S|\Z)", plan, flags=re.S):
        assert "keys=[]" in block


def test_scoring_is_map_only_after_dedupe(spark, small_dir):
    plan = physical(passengers.score_survival_requests(spark, small_dir))
    # One shuffle for the request dedupe; none for features or the margin.
    assert plan.count("Exchange hashpartitioning") == 1
