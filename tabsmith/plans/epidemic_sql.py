"""Reference SQL (DuckDB dialect) for the epidemic reports.

Each constant states in plain SQL what one report returns, over views named after the
raw inputs (``case_reports``, ``testing_reports``, ``vaccination_reports``). The test
suite runs them with DuckDB and compares the results with the Spark plans.
"""

from __future__ import annotations

from tabsmith.functions.regions import REGION_ALIASES


def _day_first(c: str) -> str:
    return f"""coalesce(
      CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
           THEN try_strptime({c}, '%d/%m/%Y')::DATE END,
      CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$')
           THEN try_strptime({c}, '%d-%m-%Y')::DATE END,
      CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}$')
           THEN try_strptime(regexp_replace({c}, '/([0-9]{{2}})$', '/20\\1'), '%d/%m/%Y')::DATE END,
      CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
           THEN try_strptime({c}, '%Y-%m-%d')::DATE END)"""


def _strict_dmy(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') "
            f"THEN try_strptime({c}, '%d-%m-%Y')::DATE END")


def _count_text(c: str) -> str:
    return (f"coalesce(CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+([.][0-9]*)?$') "
            f"THEN TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS BIGINT) END, 0)")


def _canonical(c: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in REGION_ALIASES.items())
    return f"(CASE {c} {cases} ELSE {c} END)"


def _fill(c: str) -> str:
    return f"CAST(trunc(coalesce(CASE WHEN NOT isnan({c}) THEN {c} END, 0)) AS BIGINT)"


def _keep(c: str) -> str:
    return f"CAST(trunc(CASE WHEN NOT isnan({c}) THEN {c} END) AS BIGINT)"


DROPPED = "('Unassigned', 'All States/UTs')"

CLEAN_CASES_SQL = f"""
SELECT * FROM (
  SELECT {_day_first('Date')} AS Date, {_canonical('State_UnionTerritory')} AS State,
         {_count_text('Cured')} AS Cured, {_count_text('Deaths')} AS Deaths,
         CAST(coalesce(Confirmed, 0) AS BIGINT) AS Confirmed
  FROM case_reports) c
WHERE State IS NULL OR State NOT IN {DROPPED}
"""

CLEAN_TESTING_SQL = f"""
SELECT * FROM (
  SELECT {_strict_dmy('Date')} AS Date, {_canonical('State')} AS State,
         {_fill('TotalSamples')} AS TotalSamples, {_fill('Negative')} AS Negative,
         {_fill('Positive')} AS Positive
  FROM testing_reports WHERE Date IS NOT NULL) t
WHERE State IS NULL OR State NOT IN {DROPPED}
"""

CLEAN_VACCINATION_SQL = f"""
SELECT * FROM (
  SELECT {_day_first('Updated_On')} AS Date, {_canonical('State')} AS State,
         {_fill('Total_Doses_Administered')} AS Total_Doses_Administered,
         {_fill('First_Dose_Administered')} AS First_Dose_Administered,
         {_fill('Second_Dose_Administered')} AS Second_Dose_Administered,
         {_fill('Total_Individuals_Vaccinated')} AS Total_Individuals_Vaccinated
  FROM vaccination_reports) v
WHERE Date IS NOT NULL AND (State IS NULL OR State NOT IN {DROPPED})
"""

CANONICAL_REGION_NAMES_SQL = f"""
SELECT raw, {_canonical('raw')} AS canonical,
       coalesce({_canonical('raw')} IN {DROPPED}, false) AS dropped
FROM (SELECT State_UnionTerritory AS raw FROM case_reports
      UNION SELECT State FROM testing_reports
      UNION SELECT State FROM vaccination_reports) r
"""

FEED_DATE_AUDIT_SQL = f"""
SELECT 'cases' AS feed, count(*) AS rows, count(d) AS parsed,
       count(*) FILTER (WHERE t IS NOT NULL AND d IS NULL) AS unparsed,
       count(*) FILTER (WHERE t IS NULL) AS missing, min(d) AS first_date, max(d) AS last_date
FROM (SELECT Date AS t, {_day_first('Date')} AS d FROM case_reports) a
UNION ALL
SELECT 'testing', count(*), count(d), count(*) FILTER (WHERE t IS NOT NULL AND d IS NULL),
       count(*) FILTER (WHERE t IS NULL), min(d), max(d)
FROM (SELECT Date AS t, {_strict_dmy('Date')} AS d FROM testing_reports) b
UNION ALL
SELECT 'vaccination', count(*), count(d), count(*) FILTER (WHERE t IS NOT NULL AND d IS NULL),
       count(*) FILTER (WHERE t IS NULL), min(d), max(d)
FROM (SELECT Updated_On AS t, {_day_first('Updated_On')} AS d FROM vaccination_reports) c
"""

COERCE_COUNT_TEXT_SQL = f"""
SELECT Sno, Cured, Deaths, {_count_text('Cured')} AS cured_n, {_count_text('Deaths')} AS deaths_n
FROM case_reports
"""

NATIONAL_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_CASES_SQL}), v AS ({CLEAN_VACCINATION_SQL}),
cd AS (SELECT max(Date) AS d FROM c), vd AS (SELECT max(Date) AS d FROM v),
ct AS (SELECT cd.d AS cases_date, CAST(sum(Confirmed) AS BIGINT) AS total_confirmed,
              CAST(sum(Deaths) AS BIGINT) AS total_deaths
       FROM cd LEFT JOIN c ON c.Date = cd.d GROUP BY cd.d),
vt AS (SELECT vd.d AS vaccination_date, CAST(sum(Total_Doses_Administered) AS BIGINT) AS total_doses
       FROM vd LEFT JOIN v ON v.Date = vd.d GROUP BY vd.d)
SELECT cases_date, total_confirmed, total_deaths, vaccination_date, total_doses,
       coalesce(format('{{:,}}', total_confirmed), 'N/A') AS confirmed_text,
       coalesce(format('{{:,}}', total_deaths), 'N/A') AS deaths_text,
       coalesce(format('{{:,}}', total_doses), 'N/A') AS doses_text
FROM ct, vt
"""

REGION_CASE_SERIES_SQL = f"""
SELECT State, Date, Confirmed, Cured, Deaths, Confirmed - Cured - Deaths AS Active
FROM ({CLEAN_CASES_SQL}) c WHERE State IS NOT NULL
"""

REGION_LIST_SQL = f"""
WITH s AS (SELECT DISTINCT State FROM ({CLEAN_CASES_SQL}) c WHERE State IS NOT NULL),
r AS (SELECT State, CAST(row_number() OVER (ORDER BY State COLLATE "binary") AS INTEGER) AS position FROM s)
SELECT State, position,
       CASE WHEN (SELECT count(*) FROM s WHERE State = 'Kerala') > 0 THEN State = 'Kerala'
            ELSE position = 1 END AS is_default
FROM r
"""

LATEST_TESTING_PER_REGION_SQL = f"""
WITH t AS (
  SELECT * FROM (
    SELECT {_strict_dmy('Date')} AS Date, {_canonical('State')} AS State,
           {_keep('TotalSamples')} AS TotalSamples
    FROM testing_reports WHERE Date IS NOT NULL) x
  WHERE State IS NOT NULL AND State NOT IN {DROPPED}),
k AS (SELECT State, max(Date) AS samples_date FROM t WHERE TotalSamples IS NOT NULL GROUP BY State)
SELECT s.State, k.samples_date,
       (SELECT max(TotalSamples) FROM t WHERE t.State = s.State AND t.Date = k.samples_date
        AND TotalSamples IS NOT NULL) AS latest_samples
FROM (SELECT DISTINCT State FROM t) s LEFT JOIN k ON k.State = s.State
"""

LATEST_VACCINATION_PER_REGION_SQL = f"""
WITH v AS (
  SELECT * FROM (
    SELECT {_day_first('Updated_On')} AS Date, {_canonical('State')} AS State,
           {_keep('Total_Doses_Administered')} AS doses,
           {_keep('Total_Individuals_Vaccinated')} AS individuals
    FROM vaccination_reports) x
  WHERE Date IS NOT NULL AND State IS NOT NULL AND State NOT IN {DROPPED}),
d AS (SELECT State, max(Date) AS doses_date FROM v WHERE doses IS NOT NULL GROUP BY State),
i AS (SELECT State, max(Date) AS individuals_date FROM v WHERE individuals IS NOT NULL GROUP BY State)
SELECT s.State, d.doses_date,
       (SELECT max(doses) FROM v WHERE v.State = s.State AND v.Date = d.doses_date) AS latest_doses,
       i.individuals_date,
       (SELECT max(individuals) FROM v WHERE v.State = s.State AND v.Date = i.individuals_date)
         AS latest_individuals
FROM (SELECT DISTINCT State FROM v) s
LEFT JOIN d ON d.State = s.State LEFT JOIN i ON i.State = s.State
"""

LATEST_DAY_REPORTS_SQL = f"""
WITH c AS ({CLEAN_CASES_SQL})
SELECT State, Date, Confirmed, Deaths FROM c WHERE Date = (SELECT max(Date) FROM c)
"""

DAILY_NEW_CASES_SQL = f"""
WITH d AS (SELECT State, Date, max(Confirmed) AS confirmed FROM ({CLEAN_CASES_SQL}) c
           WHERE State IS NOT NULL AND Date IS NOT NULL GROUP BY State, Date)
SELECT State, Date, confirmed,
       confirmed - lag(confirmed) OVER (PARTITION BY State ORDER BY Date) AS new_cases
FROM d
"""

ROLLING_WEEK_NEW_CASES_SQL = f"""
WITH d AS (SELECT State, Date, max(Confirmed) AS confirmed FROM ({CLEAN_CASES_SQL}) c
           WHERE State IS NOT NULL AND Date IS NOT NULL GROUP BY State, Date)
SELECT a.State, a.Date,
       (a.confirmed - (SELECT b.confirmed FROM d b WHERE b.State = a.State
                       AND b.Date <= a.Date - INTERVAL 7 DAY ORDER BY b.Date DESC LIMIT 1)) / 7.0
       AS avg_7d
FROM d a
"""

NATIONAL_DAILY_TOTALS_SQL = f"""
WITH r AS (SELECT State, Date, Confirmed, Cured, Deaths,
                  row_number() OVER (PARTITION BY State, Date
                                     ORDER BY Confirmed DESC, Cured DESC, Deaths DESC) AS rn
           FROM ({CLEAN_CASES_SQL}) c WHERE State IS NOT NULL AND Date IS NOT NULL)
SELECT Date, count(*) AS regions, CAST(sum(Confirmed) AS BIGINT) AS confirmed,
       CAST(sum(Cured) AS BIGINT) AS cured, CAST(sum(Deaths) AS BIGINT) AS deaths
FROM r WHERE rn = 1 GROUP BY Date
"""

FATALITY_RATIO_BY_REGION_SQL = f"""
WITH r AS (SELECT State, Date, Confirmed, Cured, Deaths,
                  row_number() OVER (PARTITION BY State
                                     ORDER BY Date DESC, Confirmed DESC, Cured DESC, Deaths DESC) AS rn
           FROM ({CLEAN_CASES_SQL}) c WHERE State IS NOT NULL AND Date IS NOT NULL)
SELECT State, Date, Confirmed, Deaths,
       CASE WHEN Confirmed = 0 THEN NULL ELSE CAST(Deaths AS DOUBLE) / Confirmed END AS ratio
FROM r WHERE rn = 1
"""

ROLLUP_RECONCILIATION_SQL = f"""
WITH v AS (SELECT {_day_first('Updated_On')} AS Date, {_canonical('State')} AS State,
                  {_fill('Total_Doses_Administered')} AS doses
           FROM vaccination_reports),
p AS (SELECT Date, State, max(doses) AS doses FROM v WHERE Date IS NOT NULL GROUP BY Date, State),
g AS (SELECT Date,
             max(doses) FILTER (WHERE State = 'All States/UTs') AS rollup_doses,
             CAST(coalesce(sum(doses) FILTER (WHERE State IS NOT NULL AND State NOT IN {DROPPED}), 0)
                  AS BIGINT) AS regional_doses
      FROM p GROUP BY Date)
SELECT Date, rollup_doses, regional_doses, rollup_doses - regional_doses AS difference FROM g
"""

LATEST_REGION_COUNTS_SQL = f"""
WITH r AS (SELECT State, Date, Confirmed, Cured, Deaths,
                  row_number() OVER (PARTITION BY State
                                     ORDER BY Date DESC, Confirmed DESC, Cured DESC, Deaths DESC) AS rn
           FROM ({CLEAN_CASES_SQL}) c WHERE State IS NOT NULL AND Date IS NOT NULL)
SELECT State, Date, Confirmed, Cured, Deaths FROM r WHERE rn = 1
"""

TESTING_VACCINATION_SUMMARY_SQL = f"""
SELECT coalesce(t.State, v.State) AS State,
       coalesce(t.latest_samples, 0) AS "Latest Total Samples Tested",
       coalesce(v.latest_doses, 0) AS "Latest Total Doses Administered",
       coalesce(v.latest_individuals, 0) AS "Latest Total Individuals Vaccinated"
FROM ({LATEST_TESTING_PER_REGION_SQL}) t
FULL OUTER JOIN ({LATEST_VACCINATION_PER_REGION_SQL}) v ON t.State = v.State
"""

DEFAULT_REGION_CASE_SERIES_SQL = f"""
WITH s AS ({REGION_CASE_SERIES_SQL}),
d AS (SELECT CASE WHEN count(*) FILTER (WHERE State = 'Kerala') > 0 THEN 'Kerala'
                  ELSE min(State) END AS State FROM s)
SELECT s.* FROM s JOIN d ON s.State = d.State
"""


def _known_count(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+([.][0-9]*)?$') "
            f"THEN TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")


# Every known count of the three feeds as (measure, State, Date, value).
KNOWN_COUNTS_SQL = f"""
reports AS (
  SELECT {_canonical('State_UnionTerritory')} AS State, {_day_first('Date')} AS Date,
         unnest([{{'measure': 'Confirmed', 'value': CAST(Confirmed AS BIGINT)}},
                 {{'measure': 'Cured', 'value': {_known_count('Cured')}}},
                 {{'measure': 'Deaths', 'value': {_known_count('Deaths')}}}], recursive := true)
  FROM case_reports
  UNION ALL
  SELECT {_canonical('State')}, {_strict_dmy('Date')}, 'TotalSamples', {_keep('TotalSamples')} FROM testing_reports
  UNION ALL
  SELECT {_canonical('State')}, {_day_first('Updated_On')},
         unnest([{{'measure': 'Total_Doses_Administered', 'value': {_keep('Total_Doses_Administered')}}},
                 {{'measure': 'Total_Individuals_Vaccinated', 'value': {_keep('Total_Individuals_Vaccinated')}}}],
                recursive := true)
  FROM vaccination_reports),
known AS (
  SELECT measure, State, Date, max(value) AS value FROM reports
  WHERE State NOT IN {DROPPED} AND Date IS NOT NULL GROUP BY ALL)
"""

REGION_DAILY_PANEL_SQL = f"""
WITH {KNOWN_COUNTS_SQL},
last_known AS (
  SELECT d.State, d.Date, k.measure, arg_max(k.value, k.Date) AS value
  FROM (SELECT DISTINCT State, Date FROM known) d
  LEFT JOIN known k ON k.State = d.State AND k.Date <= d.Date AND k.value IS NOT NULL
  GROUP BY ALL)
SELECT State, Date,
       max(value) FILTER (measure = 'Confirmed') AS confirmed,
       max(value) FILTER (measure = 'TotalSamples') AS samples,
       max(value) FILTER (measure = 'Total_Doses_Administered') AS doses,
       max(value) FILTER (measure = 'Total_Individuals_Vaccinated') AS individuals
FROM last_known GROUP BY State, Date
"""

FALLING_COUNT_AUDIT_SQL = f"""
WITH {KNOWN_COUNTS_SQL}
SELECT k.measure, k.State, k.Date, k.value, max(e.value) AS earlier_max, max(e.value) - k.value AS shortfall
FROM known k JOIN known e ON e.measure = k.measure AND e.State = k.State AND e.Date < k.Date
GROUP BY k.measure, k.State, k.Date, k.value HAVING max(e.value) > k.value
"""

REPORTING_GAP_AUDIT_SQL = f"""
WITH reports AS (
  SELECT 'cases' AS feed, {_canonical('State_UnionTerritory')} AS State, {_day_first('Date')} AS Date FROM case_reports
  UNION SELECT 'testing', {_canonical('State')}, {_strict_dmy('Date')} FROM testing_reports
  UNION SELECT 'vaccination', {_canonical('State')}, {_day_first('Updated_On')} FROM vaccination_reports),
sent AS (SELECT * FROM reports WHERE State NOT IN {DROPPED} AND Date IS NOT NULL),
expected AS (
  SELECT feed, State, unnest(generate_series(min(Date), any_value(latest), INTERVAL 1 DAY))::DATE AS Date
  FROM sent JOIN (SELECT feed, max(Date) AS latest FROM sent GROUP BY feed) USING (feed) GROUP BY feed, State),
missing AS (
  SELECT *, Date - CAST(row_number() OVER (PARTITION BY feed, State ORDER BY Date) AS INTEGER) AS run
  FROM (SELECT * FROM expected EXCEPT SELECT * FROM sent))
SELECT feed, State, min(Date) AS first_missing, max(Date) AS last_missing, count(*) AS days,
       max(Date) = (SELECT max(Date) FROM sent s WHERE s.feed = missing.feed) AS ongoing
FROM missing GROUP BY feed, State, run
"""

FORECAST_REGION_CASES_SQL = f"""
WITH reports AS (
  SELECT {_canonical('State_UnionTerritory')} AS State, {_day_first('Date')} AS Date, Confirmed FROM case_reports),
known AS (SELECT * FROM reports WHERE State NOT IN {DROPPED} AND Date IS NOT NULL AND Confirmed IS NOT NULL),
ends AS (
  SELECT State, max(Date) AS last_date, unnest(range((max(Date) - min(Date)) // 7 + 1)) AS k FROM known GROUP BY State),
totals AS (
  SELECT e.State, last_date, k, max(Confirmed) AS c
  FROM ends e JOIN known r ON r.State = e.State AND r.Date <= last_date - CAST(7 * k AS INTEGER) GROUP BY ALL),
weeks AS (
  SELECT a.*, a.c - b.c AS new FROM totals a LEFT JOIN totals b ON b.State = a.State AND b.k = a.k + 1),
lagged AS (
  SELECT w.*, p.new AS x1, q.new AS x2 FROM weeks w
  LEFT JOIN weeks p ON p.State = w.State AND p.k = w.k + 1 LEFT JOIN weeks q ON q.State = w.State AND q.k = w.k + 2),
sums AS (
  SELECT count(*) * var_pop(x1) + 0.5 AS s11, count(*) * var_pop(x2) + 0.5 AS s22, count(*) * covar_pop(x1, x2) AS s12,
         count(*) * covar_pop(x1, new) AS s1y, count(*) * covar_pop(x2, new) AS s2y,
         avg(x1) AS m1, avg(x2) AS m2, avg(new) AS my
  FROM lagged WHERE k > 0 AND x2 IS NOT NULL),
slopes AS (
  SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
         (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2 FROM sums),
model AS (SELECT b1, b2, my - b1 * m1 - b2 * m2 AS a FROM slopes),
predicted AS (SELECT *, a + b1 * x1 + b2 * x2 AS last_week_p, a + b1 * new + b2 * x1 AS next_week_p FROM lagged, model)
SELECT State, last_date, c AS confirmed, new AS last_week,
       CASE WHEN last_week_p < 0 THEN 0 ELSE last_week_p END AS last_week_predicted,
       CASE WHEN next_week_p < 0 THEN 0 ELSE next_week_p END AS next_week_predicted
FROM predicted WHERE k = 0
"""
