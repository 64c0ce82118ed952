"""Request reports and stream results agree with reference SQL over the whole tables."""

import pytest

from tabsmith.jobs import requests as request_jobs
from tabsmith.jobs import requests_sql
from tabsmith.jobs import streams as stream_jobs
from tabsmith.streaming import streams_sql
from tests.oracle import assert_matches_sql

CASES = [
    (request_jobs.request_rejections_by_day, requests_sql.REQUEST_REJECTIONS_BY_DAY_SQL),
    (stream_jobs.ingest_case_feed_stream, streams_sql.INGEST_CASE_FEED_STREAM_SQL),
    (stream_jobs.latest_region_counts_stream, streams_sql.LATEST_REGION_COUNTS_STREAM_SQL),
    (stream_jobs.dedupe_requests_stream, streams_sql.DEDUPE_REQUESTS_STREAM_SQL),
    (stream_jobs.request_volume_per_hour, streams_sql.REQUEST_VOLUME_PER_HOUR_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, query, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), query, data_dir)
