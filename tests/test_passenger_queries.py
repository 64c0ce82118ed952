"""Passenger queries agree with their reference SQL."""

import pytest

from tabsmith.jobs import passengers as jobs
from tabsmith.plans import passengers_sql as sql
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.ingest_passengers, sql.INGEST_PASSENGERS_SQL),
    (jobs.dedupe_passengers, sql.DEDUPE_PASSENGERS_SQL),
    (jobs.passenger_titles, sql.PASSENGER_TITLES_SQL),
    (jobs.impute_passenger_age, sql.IMPUTE_PASSENGER_AGE_SQL),
    (jobs.impute_embarked_mode, sql.IMPUTE_EMBARKED_MODE_SQL),
    (jobs.port_dummies, sql.PORT_DUMMIES_SQL),
    (jobs.title_dummies, sql.TITLE_DUMMIES_SQL),
    (jobs.family_features, sql.FAMILY_FEATURES_SQL),
    (jobs.passenger_features, sql.PASSENGER_FEATURES_SQL),
    (jobs.stratified_split_passengers, sql.STRATIFIED_SPLIT_PASSENGERS_SQL),
    (jobs.survival_feature_levels, sql.SURVIVAL_FEATURE_LEVELS_SQL),
    (jobs.validate_survival_requests, sql.VALIDATE_SURVIVAL_REQUESTS_SQL),
    (jobs.survival_rate_by_class_sex, sql.SURVIVAL_RATE_BY_CLASS_SEX_SQL),
    (jobs.survival_rate_by_title, sql.SURVIVAL_RATE_BY_TITLE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_passenger_query_matches_sql(spark, request, job, query, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), query, data_dir)
