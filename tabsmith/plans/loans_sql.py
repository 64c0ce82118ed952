"""Reference SQL (DuckDB dialect) for the loan-risk queries that SQL can state.

Views are named after the raw inputs (``applicants``, ``loan_requests``). The model
fit, its accuracy and request scores depend on the solver and are checked in tests
against an independent solver instead.
"""

from __future__ import annotations

from tabsmith.operators.split_sql import stratified_split_sql
from tabsmith.plans.loans import (
    CATEGORY_RULES,
    EMPTY_MAP_PRIOR,
    NUMERIC_RULES,
    OTHER_GROUPS,
    PROFESSION_GROUPS,
)


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def _group(c: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in PROFESSION_GROUPS.items())
    return f"(CASE {c} {cases} ELSE 'Analyst_Consulting' END)"


def _zone(c: str) -> str:
    return (f"(CASE WHEN {c} >= 0 AND {c} <= 0.10 THEN 'stable zone' "
            f"WHEN {c} > 0.10 AND {c} <= 0.15 THEN 'risk zone' "
            f"WHEN {c} > 0.15 AND {c} <= 1.0 THEN 'high risk zone' END)")


def _errors(checks: dict[str, str]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, true) THEN '{name}' END"
                      for name, cond in checks.items())
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


SPLIT_SQL = stratified_split_sql("applicants", "Risk_Flag", "Id")

STRATIFIED_SPLIT_APPLICANTS_SQL = f"SELECT Id, Risk_Flag, split FROM ({SPLIT_SQL}) s"

_TRAIN = f"(SELECT * EXCLUDE (split) FROM ({SPLIT_SQL}) s WHERE split = 'train')"
_TEST = f"(SELECT * EXCLUDE (split) FROM ({SPLIT_SQL}) s WHERE split = 'test')"

LOAN_RISK_MAPS_SQL = f"""
SELECT 'STATE' AS level, STATE AS key, count(*) AS n, avg(Risk_Flag) AS default_rate
FROM {_TRAIN} t WHERE STATE IS NOT NULL GROUP BY STATE
UNION ALL
SELECT 'CITY', CITY, count(*), avg(Risk_Flag) FROM {_TRAIN} t WHERE CITY IS NOT NULL GROUP BY CITY
"""

RISK_ZONES_SQL = f"""
SELECT level, key, default_rate, {_zone('default_rate')} AS zone FROM ({LOAN_RISK_MAPS_SQL}) m
"""


def _encoded(rows: str, mode: str) -> str:
    """Rows with state_score and city_score under the training or scoring fallback."""
    if mode == "training":
        fallback = "SELECT avg(state_rate) AS sf, avg(city_rate) AS cf FROM joined"
    else:
        fallback = (f"SELECT coalesce(avg(default_rate) FILTER (WHERE level = 'STATE'), "
                    f"{EMPTY_MAP_PRIOR}) AS sf, coalesce(avg(default_rate) FILTER "
                    f"(WHERE level = 'CITY'), {EMPTY_MAP_PRIOR}) AS cf FROM maps")
    return f"""
WITH maps AS ({LOAN_RISK_MAPS_SQL}),
joined AS (SELECT r.*, sm.default_rate AS state_rate, cm.default_rate AS city_rate
           FROM {rows} r
           LEFT JOIN (SELECT * FROM maps WHERE level = 'STATE') sm ON r.STATE = sm.key
           LEFT JOIN (SELECT * FROM maps WHERE level = 'CITY') cm ON r.CITY = cm.key),
fb AS ({fallback})
SELECT joined.* EXCLUDE (state_rate, city_rate),
       coalesce(state_rate, sf) AS state_score, coalesce(city_rate, cf) AS city_score
FROM joined, fb
"""


TARGET_ENCODE_TRAINING_SQL = f"""
SELECT Id, state_score, city_score FROM ({_encoded(_TRAIN, 'training')}) e
"""

_REQUESTS = "(SELECT DISTINCT * FROM loan_requests)"

TARGET_ENCODE_SCORING_SQL = f"""
SELECT request_id, state_score, city_score FROM ({_encoded(_REQUESTS, 'scoring')}) e
"""


def _features(encoded: str) -> str:
    groups = ", ".join(f"'{g}': CAST(({_group('Profession')}) = '{g}' AS INTEGER)"
                       for g in OTHER_GROUPS)
    return f"""
SELECT Id, Risk_Flag, Income, Age, Experience,
       CAST(coalesce(Married_Single = 'married', false) AS INTEGER) AS Married,
       CAST(coalesce(Car_Ownership = 'yes', false) AS INTEGER) AS Car,
       CURRENT_JOB_YRS, CURRENT_HOUSE_YRS,
       CAST(coalesce(House_Ownership = 'owned', false) AS INTEGER) AS House_owned,
       CAST(coalesce(House_Ownership = 'rented', false) AS INTEGER) AS House_rented,
       MAP {{{groups}}} AS prof_groups,
       CAST(coalesce({_zone('state_score')} = 'risk zone', false) AS INTEGER) AS state_risk,
       CAST(coalesce({_zone('state_score')} = 'high risk zone', false) AS INTEGER) AS state_high_risk,
       CAST(coalesce({_zone('city_score')} = 'risk zone', false) AS INTEGER) AS city_risk,
       CAST(coalesce({_zone('city_score')} = 'high risk zone', false) AS INTEGER) AS city_high_risk
FROM ({encoded}) e
"""


APPLICANT_FEATURES_SQL = _features(_encoded(_TRAIN, "training"))
APPLICANT_FEATURES_SCORING_SQL = _features(_encoded(_TEST, "scoring"))

DEFAULT_RATE_BY_ZONE_SQL = f"""
SELECT {_zone('state_score')} AS state_zone, {_zone('city_score')} AS city_zone,
       count(*) AS applicants, count(*) FILTER (WHERE Risk_Flag = 1) AS defaults,
       count(*) FILTER (WHERE Risk_Flag = 1) / count(*) AS default_rate
FROM ({_encoded(_TEST, 'scoring')}) e GROUP BY 1, 2
"""

PROFESSION_GROUPS_SQL = f"SELECT Id, Profession, {_group('Profession')} AS \"group\" FROM applicants"

PROFESSION_DUMMIES_SQL = " UNION ALL ".join(
    f"SELECT Id, 'Profession_{g}' AS \"column\", "
    f"CAST({_group('Profession')} = '{g}' AS INTEGER) AS flag FROM applicants"
    for g in OTHER_GROUPS)

HOUSEHOLD_CODES_SQL = """
SELECT Id, CAST(coalesce(Married_Single = 'married', false) AS INTEGER) AS married,
       CAST(coalesce(Car_Ownership = 'yes', false) AS INTEGER) AS car,
       CAST(CASE House_Ownership WHEN 'rented' THEN 1 WHEN 'owned' THEN 2 ELSE 0 END AS INTEGER)
         AS house_code,
       CAST(coalesce(House_Ownership = 'owned', false) AS INTEGER) AS House_Ownership_owned,
       CAST(coalesce(House_Ownership = 'rented', false) AS INTEGER) AS House_Ownership_rented
FROM applicants
"""

DEFAULT_RATE_BY_PROFESSION_GROUP_SQL = f"""
SELECT {_group('Profession')} AS "group", count(*) AS applicants,
       count(*) FILTER (WHERE Risk_Flag = 1) AS defaults,
       count(*) FILTER (WHERE Risk_Flag = 1) / count(*) AS default_rate
FROM applicants GROUP BY 1
"""

_ISSUE_CHECKS = {name: f"NOT ({name} IN {_in(values)})" for name, values in CATEGORY_RULES.items()}
_ISSUE_CHECKS.update({"STATE": "STATE IS NULL", "CITY": "CITY IS NULL",
                      "Risk_Flag": "NOT (Risk_Flag IN (0, 1))"})

INGEST_APPLICANTS_SQL = f"SELECT *, {_errors(_ISSUE_CHECKS)} AS issues FROM applicants"


def _range(name: str, lo, hi) -> str:
    parts = [f"{name} IS NOT NULL"]
    if lo is not None:
        parts.append(f"{name} >= {lo}")
    if hi is not None:
        parts.append(f"{name} <= {hi}")
    return "NOT (" + " AND ".join(parts) + ")"


_REQUEST_CHECKS = {name: _range(name, lo, hi) for name, (lo, hi) in NUMERIC_RULES.items()}
_REQUEST_CHECKS.update(_ISSUE_CHECKS)
del _REQUEST_CHECKS["Risk_Flag"]
_REQUEST_CHECKS["STATE"] = "sm.key IS NULL"
_REQUEST_CHECKS["CITY"] = "cm.key IS NULL"

VALIDATE_LOAN_REQUESTS_SQL = f"""
WITH maps AS ({LOAN_RISK_MAPS_SQL}),
checked AS (
  SELECT r.request_id, r.submitted_at, {_errors(_REQUEST_CHECKS)} AS errors
  FROM {_REQUESTS} r
  LEFT JOIN (SELECT * FROM maps WHERE level = 'STATE') sm ON r.STATE = sm.key
  LEFT JOIN (SELECT * FROM maps WHERE level = 'CITY') cm ON r.CITY = cm.key)
SELECT request_id, timezone('UTC', submitted_at) AS submitted_at, errors,
       len(errors) = 0 AS valid FROM checked
"""


def _number_drift(c: str) -> str:
    return f"""
SELECT '{c}' AS feature, max(abs(past_share - new_share)) AS distance,
       (SELECT avg(CAST({c} < (SELECT min({c}) FROM applicants) OR {c} > (SELECT max({c}) FROM applicants) AS INT))
        FROM requests) AS unseen_share
FROM (SELECT (SELECT count(*) FROM applicants a WHERE a.{c} <= v) / (SELECT count(*) FROM applicants) AS past_share,
             (SELECT count(*) FROM requests r WHERE r.{c} <= v) / (SELECT count(*) FROM requests) AS new_share
      FROM (SELECT {c} AS v FROM applicants UNION SELECT {c} FROM requests))"""


def _text_drift(c: str) -> str:
    return f"""
SELECT '{c}', sum(abs(coalesce(p.share, 0) - coalesce(n.share, 0))) / 2,
       sum(n.share) FILTER (p.share IS NULL AND n.share IS NOT NULL)
FROM (SELECT {c} AS v, count(*) / (SELECT count(*) FROM applicants) AS share FROM applicants GROUP BY 1) p
FULL JOIN (SELECT {c} AS v, count(*) / (SELECT count(*) FROM requests) AS share FROM requests GROUP BY 1) n
  ON p.v IS NOT DISTINCT FROM n.v"""


LOAN_REQUEST_DRIFT_SQL = (
    "WITH requests AS (SELECT DISTINCT * FROM loan_requests)\nSELECT feature, distance, coalesce(unseen_share, 0) AS unseen_share FROM ("
    + "\nUNION ALL".join([_number_drift(c) for c in ("Income", "Age", "Experience", "CURRENT_JOB_YRS", "CURRENT_HOUSE_YRS")]
                         + [_text_drift(c) for c in ("Married_Single", "House_Ownership", "Car_Ownership", "Profession", "CITY", "STATE")])
    + ")")
