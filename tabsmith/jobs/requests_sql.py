"""Reference SQL (DuckDB dialect) for the reports over both kinds of requests."""

from __future__ import annotations

from tabsmith.plans.loans_sql import VALIDATE_LOAN_REQUESTS_SQL
from tabsmith.plans.passengers_sql import VALIDATE_SURVIVAL_REQUESTS_SQL

_DAY = "(DATE '1970-01-01' + CAST(floor(epoch(submitted_at) / 86400) AS INTEGER))"

REQUEST_REJECTIONS_BY_DAY_SQL = f"""
WITH allr AS (
  SELECT 'survival' AS kind, {_DAY} AS day, errors FROM ({VALIDATE_SURVIVAL_REQUESTS_SQL}) s
  UNION ALL
  SELECT 'loan', {_DAY}, errors FROM ({VALIDATE_LOAN_REQUESTS_SQL}) l),
tot AS (SELECT kind, day, count(*) AS requests,
               count(*) FILTER (WHERE len(errors) > 0) AS rejected FROM allr GROUP BY kind, day),
fld AS (SELECT kind, day, unnest(errors) AS field FROM allr),
fc AS (SELECT kind, day, field, count(*) AS rejected FROM fld GROUP BY kind, day, field)
SELECT kind, day, '' AS field, requests, rejected, rejected / requests AS rejected_share FROM tot
UNION ALL
SELECT fc.kind, fc.day, fc.field, tot.requests, fc.rejected, fc.rejected / tot.requests
FROM fc JOIN tot ON fc.kind = tot.kind AND fc.day = tot.day
"""
