"""Reference SQL (DuckDB dialect) for the passenger queries that SQL can state.

Views are named after the raw inputs (``passengers``, ``survival_requests``). The
model fit and its scores depend on the solver and are checked in tests against an
independent solver instead; the approximate medians are checked against rank bounds.
"""

from __future__ import annotations

from tabsmith.functions.text import RARE_TITLES, TITLE_PATTERN
from tabsmith.operators.split_sql import stratified_split_sql


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def _errors(checks: dict[str, str]) -> str:
    items = ", ".join(f"CASE WHEN coalesce({cond}, true) THEN '{name}' END"
                      for name, cond in checks.items())
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


RAW_TITLE = f"nullif(regexp_extract(Name, '{TITLE_PATTERN}', 1), '')"
TITLE = (f"(CASE WHEN {RAW_TITLE} IN {_in(RARE_TITLES)} THEN 'Rare' "
         f"WHEN {RAW_TITLE} = 'Mme' THEN 'Mrs' WHEN {RAW_TITLE} = 'Ms' THEN 'Miss' "
         f"ELSE {RAW_TITLE} END)")
SEX_CODE = "CAST(CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 ELSE -1 END AS INTEGER)"

DISTINCT_PASSENGERS = """(
  SELECT PassengerId, any_value(Survived) AS Survived, any_value(Pclass) AS Pclass,
         any_value(Name) AS Name, any_value(Sex) AS Sex, any_value(Age) AS Age,
         any_value(SibSp) AS SibSp, any_value(Parch) AS Parch, any_value(Ticket) AS Ticket,
         any_value(Fare) AS Fare, any_value(Cabin) AS Cabin, any_value(Embarked) AS Embarked,
         count(*) AS copies
  FROM passengers GROUP BY PassengerId)"""

DEDUPE_PASSENGERS_SQL = f"SELECT * FROM {DISTINCT_PASSENGERS} d"

_ISSUES = {
    "Age": "Age IS NOT NULL AND NOT (Age > 0 AND Age <= 100)",
    "Embarked": "Embarked IS NULL OR Embarked NOT IN ('C', 'Q', 'S')",
    "Fare": "Fare IS NOT NULL AND NOT (Fare >= 0 AND Fare <= 600)",
    "Name": "Name IS NULL",
    "Parch": "Parch IS NULL OR NOT (Parch >= 0 AND Parch <= 10)",
    "Pclass": "Pclass IS NULL OR Pclass NOT IN (1, 2, 3)",
    "Sex": "Sex IS NULL OR Sex NOT IN ('male', 'female')",
    "SibSp": "SibSp IS NULL OR NOT (SibSp >= 0 AND SibSp <= 10)",
}

INGEST_PASSENGERS_SQL = f"""
SELECT * EXCLUDE (copies), {_errors(_ISSUES)} AS issues FROM {DISTINCT_PASSENGERS} d
"""

PASSENGER_TITLES_SQL = f"""
SELECT PassengerId, Name, {RAW_TITLE} AS raw_title, {TITLE} AS title FROM passengers
"""

IMPUTE_PASSENGER_AGE_SQL = """
WITH m AS (SELECT Sex, Pclass, median(Age) AS med FROM passengers
           WHERE Sex IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL GROUP BY Sex, Pclass)
SELECT p.PassengerId, p.Sex, p.Pclass, p.Age, coalesce(p.Age, m.med) AS Age_filled
FROM passengers p LEFT JOIN m ON p.Sex = m.Sex AND p.Pclass = m.Pclass
"""

_MODE = """(SELECT Embarked FROM passengers WHERE Embarked IS NOT NULL
            GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1)"""

IMPUTE_EMBARKED_MODE_SQL = f"""
SELECT PassengerId, Embarked, coalesce(Embarked, {_MODE}) AS Embarked_filled FROM passengers
"""

PORT_DUMMIES_SQL = f"""
WITH f AS (SELECT PassengerId, coalesce(Embarked, {_MODE}) AS port FROM passengers),
lv AS (SELECT DISTINCT port AS level FROM f WHERE port IS NOT NULL)
SELECT f.PassengerId, lv.level, CAST(coalesce(f.port = lv.level, false) AS INTEGER) AS flag
FROM f, lv WHERE lv.level > (SELECT min(level) FROM lv)
"""

TITLE_DUMMIES_SQL = f"""
WITH f AS (SELECT PassengerId, {TITLE} AS title FROM passengers),
lv AS (SELECT DISTINCT title AS level FROM f WHERE title IS NOT NULL)
SELECT f.PassengerId, lv.level, CAST(coalesce(f.title = lv.level, false) AS INTEGER) AS flag
FROM f, lv WHERE lv.level > (SELECT min(level) FROM lv)
"""

FAMILY_FEATURES_SQL = """
SELECT PassengerId, SibSp + Parch + 1 AS FamilySize,
       CAST(CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS INTEGER) AS IsAlone,
       CAST(Fare AS DOUBLE) / (SibSp + Parch + 1) AS FarePerPerson
FROM passengers
"""


def _features_sql(source: str) -> str:
    mode = (f"(SELECT Embarked FROM {source} s WHERE Embarked IS NOT NULL "
            f"GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1)")
    return f"""
WITH src AS (SELECT * FROM {source} s),
m AS (SELECT Sex, Pclass, median(Age) AS med FROM src
      WHERE Sex IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL GROUP BY Sex, Pclass),
f AS (SELECT src.*, coalesce(src.Age, m.med) AS age_f, coalesce(Embarked, {mode}) AS port,
             {TITLE} AS title
      FROM src LEFT JOIN m ON src.Sex = m.Sex AND src.Pclass = m.Pclass),
ports AS (SELECT list(DISTINCT port ORDER BY port) AS lv FROM f WHERE port IS NOT NULL),
titles AS (SELECT list(DISTINCT title ORDER BY title) AS lv FROM f WHERE title IS NOT NULL)
SELECT PassengerId, Survived, Pclass, {SEX_CODE} AS Sex, age_f AS Age, SibSp, Parch, Fare,
       SibSp + Parch + 1 AS FamilySize,
       CAST(CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS INTEGER) AS IsAlone,
       CAST(Fare AS DOUBLE) / (SibSp + Parch + 1) AS FarePerPerson,
       map_from_entries(
         list_transform(ports.lv[2:], lambda l: {{'key': 'Embarked_' || l,
                        'value': CAST(coalesce(port = l, false) AS INTEGER)}})
         || list_transform(titles.lv[2:], lambda l: {{'key': 'Title_' || l,
                        'value': CAST(coalesce(title = l, false) AS INTEGER)}})) AS dummies
FROM f, ports, titles
"""


PASSENGER_FEATURES_SQL = _features_sql("passengers")

STRATIFIED_SPLIT_PASSENGERS_SQL = f"""
SELECT PassengerId, Survived, split FROM ({stratified_split_sql(
    "(SELECT PassengerId, Survived FROM passengers WHERE Survived IS NOT NULL)",
    "Survived", "PassengerId")}) s
"""

SURVIVAL_FEATURE_LEVELS_SQL = f"""
WITH src AS (SELECT * FROM passengers WHERE Survived IS NOT NULL),
mode AS (SELECT Embarked AS v FROM src WHERE Embarked IS NOT NULL
         GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1),
ports AS (SELECT DISTINCT coalesce(Embarked, (SELECT v FROM mode)) AS v FROM src),
titles AS (SELECT DISTINCT {TITLE} AS v FROM src)
SELECT 'level' AS kind, 'Embarked' AS name, v AS value, v = (SELECT min(v) FROM ports) AS dropped
FROM ports WHERE v IS NOT NULL
UNION ALL
SELECT 'level', 'Title', v, v = (SELECT min(v) FROM titles) FROM titles WHERE v IS NOT NULL
UNION ALL
SELECT 'median', Sex || '|' || CAST(Pclass AS VARCHAR), CAST(median(Age) AS VARCHAR), false
FROM src WHERE Sex IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL GROUP BY Sex, Pclass
UNION ALL
SELECT 'mode', 'Embarked', v, false FROM mode
"""

_REQUEST_CHECKS = {
    "Age": "Age IS NULL OR NOT (Age > 0 AND Age <= 100)",
    "Embarked": "Embarked IS NULL OR Embarked NOT IN ('C', 'Q', 'S')",
    "Fare": "Fare IS NULL OR NOT (Fare >= 0 AND Fare <= 600)",
    "Parch": "Parch IS NULL OR NOT (Parch >= 0 AND Parch <= 10)",
    "PassengerId": "PassengerId IS NULL OR PassengerId < 0",
    "Pclass": "Pclass IS NULL OR Pclass NOT IN (1, 2, 3)",
    "Sex": "Sex IS NULL OR Sex NOT IN ('male', 'female')",
    "SibSp": "SibSp IS NULL OR NOT (SibSp >= 0 AND SibSp <= 10)",
}

VALIDATE_SURVIVAL_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM survival_requests),
c AS (SELECT request_id, submitted_at, {_errors(_REQUEST_CHECKS)} AS errors FROM r)
SELECT request_id, timezone('UTC', submitted_at) AS submitted_at, errors,
       len(errors) = 0 AS valid FROM c
"""

SURVIVAL_RATE_BY_CLASS_SEX_SQL = f"""
SELECT Pclass, {SEX_CODE} AS sex_code, count(*) AS passengers,
       count(*) FILTER (WHERE Survived = 1) AS survivors,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS survival_rate
FROM {DISTINCT_PASSENGERS} d WHERE Survived IS NOT NULL GROUP BY 1, 2
"""

SURVIVAL_RATE_BY_TITLE_SQL = f"""
SELECT {TITLE} AS title, count(*) AS passengers,
       count(*) FILTER (WHERE Survived = 1) AS survivors,
       count(*) FILTER (WHERE Survived = 1) / count(*) AS survival_rate
FROM {DISTINCT_PASSENGERS} d WHERE Survived IS NOT NULL GROUP BY 1
"""
