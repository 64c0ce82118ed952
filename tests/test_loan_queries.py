"""Loan-risk queries agree with their reference SQL."""

import pytest

from tabsmith.jobs import loans as jobs
from tabsmith.plans import loans as plan
from tabsmith.plans import loans_sql as sql
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.ingest_applicants, sql.INGEST_APPLICANTS_SQL),
    (jobs.stratified_split_applicants, sql.STRATIFIED_SPLIT_APPLICANTS_SQL),
    (jobs.loan_risk_maps, sql.LOAN_RISK_MAPS_SQL),
    (jobs.risk_zones, sql.RISK_ZONES_SQL),
    (jobs.target_encode_training, sql.TARGET_ENCODE_TRAINING_SQL),
    (jobs.target_encode_scoring, sql.TARGET_ENCODE_SCORING_SQL),
    (jobs.applicant_features, sql.APPLICANT_FEATURES_SQL),
    (jobs.applicant_features_scoring, sql.APPLICANT_FEATURES_SCORING_SQL),
    (jobs.default_rate_by_zone, sql.DEFAULT_RATE_BY_ZONE_SQL),
    (jobs.profession_groups, sql.PROFESSION_GROUPS_SQL),
    (jobs.profession_dummies, sql.PROFESSION_DUMMIES_SQL),
    (jobs.household_codes, sql.HOUSEHOLD_CODES_SQL),
    (jobs.default_rate_by_profession_group, sql.DEFAULT_RATE_BY_PROFESSION_GROUP_SQL),
    (jobs.validate_loan_requests, sql.VALIDATE_LOAN_REQUESTS_SQL),
    (jobs.loan_request_drift, sql.LOAN_REQUEST_DRIFT_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_loan_query_matches_sql(spark, request, job, query, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), query, data_dir)


def people(spark, incomes, city="X"):
    """Applicants or requests made up for the test."""
    schema = ", ".join([f"{c} long" for c in plan.COMPARED_NUMBERS] + [f"{c} string" for c in plan.COMPARED_TEXT])
    return spark.createDataFrame([(i, 30, 5, 2, 10, "single", None, "no", "Chef", city, "S") for i in incomes], schema)


def test_drift_between_equal_different_and_missing_people(spark):
    past = people(spark, [100, 200, 300, 400])
    same = plan.request_drift(past, people(spark, [400, 300, 200, 100] * 3)).collect()
    assert len(same) == 11 and {(r.distance, r.unseen_share) for r in same} == {(0.0, 0.0)}
    moved = {r.feature: (r.distance, r.unseen_share) for r in plan.request_drift(past, people(spark, [200, 350, 500, 50], "x")).collect()}
    assert moved["CITY"] == (1.0, 1.0) and moved["STATE"] == (0.0, 0.0) and moved["House_Ownership"] == (0.0, 0.0)
    assert moved["Income"] == (0.25, 0.5)
    for a, b in ((past, past.limit(0)), (past.limit(0), past), (past.limit(0), past.limit(0))):
        assert [(r.distance, r.unseen_share) for r in plan.request_drift(a, b).collect()] == [(None, None)] * 11


def test_drift_of_a_feature_with_many_values_is_shared_by_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        drift = plan.request_drift(people(spark, range(0, 6000, 2)), people(spark, range(1000, 7000, 2)))
        income = {r.feature: r for r in drift.collect()}["Income"]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert (income.distance, income.unseen_share) == (pytest.approx(1 / 6), pytest.approx(1 / 6))
