"""Reference SQL (DuckDB dialect) for what the streams hold once every file is read.

A stream over a whole table must end with the same contents as the batch query over
that table; these statements state those contents.
"""

from __future__ import annotations

from tabsmith.plans.epidemic_sql import CLEAN_CASES_SQL, LATEST_REGION_COUNTS_SQL

INGEST_CASE_FEED_STREAM_SQL = CLEAN_CASES_SQL
LATEST_REGION_COUNTS_STREAM_SQL = LATEST_REGION_COUNTS_SQL

_REQUESTS = """
SELECT DISTINCT 'survival' AS kind, request_id, submitted_at FROM survival_requests
UNION ALL
SELECT DISTINCT 'loan', request_id, submitted_at FROM loan_requests
"""

DEDUPE_REQUESTS_STREAM_SQL = f"""
SELECT kind, request_id, timezone('UTC', submitted_at) AS submitted_at FROM ({_REQUESTS}) r
"""

REQUEST_VOLUME_PER_HOUR_SQL = f"""
SELECT kind, make_timestamp(CAST(floor(epoch_us(submitted_at) / 3600000000) AS BIGINT)
                            * 3600000000) AS hour_start,
       count(*) AS requests
FROM ({_REQUESTS}) r GROUP BY 1, 2
"""
