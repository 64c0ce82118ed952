"""Epidemic reports agree with their reference SQL on the shipped and odd tables."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsmith.jobs import epidemic as jobs
from tabsmith.plans import epidemic as plan
from tabsmith.plans import epidemic_sql as sql
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.clean_case_feed, sql.CLEAN_CASES_SQL),
    (jobs.clean_testing_feed, sql.CLEAN_TESTING_SQL),
    (jobs.clean_vaccination_feed, sql.CLEAN_VACCINATION_SQL),
    (jobs.canonical_region_names, sql.CANONICAL_REGION_NAMES_SQL),
    (jobs.feed_date_audit, sql.FEED_DATE_AUDIT_SQL),
    (jobs.coerce_count_text, sql.COERCE_COUNT_TEXT_SQL),
    (jobs.national_summary, sql.NATIONAL_SUMMARY_SQL),
    (jobs.region_case_series, sql.REGION_CASE_SERIES_SQL),
    (jobs.region_list, sql.REGION_LIST_SQL),
    (jobs.latest_testing_per_region, sql.LATEST_TESTING_PER_REGION_SQL),
    (jobs.latest_vaccination_per_region, sql.LATEST_VACCINATION_PER_REGION_SQL),
    (jobs.latest_day_reports, sql.LATEST_DAY_REPORTS_SQL),
    (jobs.daily_new_cases, sql.DAILY_NEW_CASES_SQL),
    (jobs.rolling_week_new_cases, sql.ROLLING_WEEK_NEW_CASES_SQL),
    (jobs.national_daily_totals, sql.NATIONAL_DAILY_TOTALS_SQL),
    (jobs.fatality_ratio_by_region, sql.FATALITY_RATIO_BY_REGION_SQL),
    (jobs.rollup_reconciliation, sql.ROLLUP_RECONCILIATION_SQL),
    (jobs.testing_vaccination_summary, sql.TESTING_VACCINATION_SUMMARY_SQL),
    (jobs.default_region_case_series, sql.DEFAULT_REGION_CASE_SERIES_SQL),
    (jobs.region_daily_panel, sql.REGION_DAILY_PANEL_SQL),
    (jobs.falling_count_audit, sql.FALLING_COUNT_AUDIT_SQL),
    (jobs.reporting_gap_audit, sql.REPORTING_GAP_AUDIT_SQL),
    (jobs.forecast_region_cases, sql.FORECAST_REGION_CASES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, job, query, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), query, data_dir)


def test_default_region_series_is_one_region_in_date_order(spark, small_dir):
    rows = jobs.default_region_case_series(spark, small_dir).collect()
    default = [r.State for r in jobs.region_list(spark, small_dir).collect() if r.is_default]
    assert {r.State for r in rows} == set(default)
    dates = [r.Date for r in rows]
    known = [d for d in dates if d is not None]
    assert known == sorted(known) and dates[:len(known)] == known


# Reports made up for the test: (region, day, count), out of order, repeated, with gaps and falls.
MADE_UP_CASES = [("A", 3, "8"), ("A", 1, "10"), ("A", 1, "10"), ("A", 4, None), ("A", 5, "10"), ("A", 6, "9"), ("A", 6, "12"),
         ("A", 7, "-"), ("B", 2, "1"), (None, 2, "99"), ("A", None, "99")]
TESTS = [("A", 2, 5.0), ("A", 8, None), ("C", 1, None)]


def made_up_feeds(spark, cases, tests):
    day = lambda d: None if d is None else datetime.date(2021, 1, d)
    case_rows = [(day(d), s, None, None, int(c) if c and c != "-" else None) for s, d, c in cases]
    test_rows = [(day(d), s, None if n is None else int(n), None, None) for s, d, n in tests]
    return (spark.createDataFrame(case_rows, "Date date, State string, Cured long, Deaths long, Confirmed long"),
            spark.createDataFrame(test_rows, "Date date, State string, TotalSamples long, Negative long, Positive long"),
            spark.createDataFrame([], "Date date, State string, Total_Doses_Administered long, First_Dose_Administered long, "
                                      "Second_Dose_Administered long, Total_Individuals_Vaccinated long"))


def test_panel_and_falls_of_a_few_reports(spark):
    for cases, tests in ((MADE_UP_CASES, TESTS), (MADE_UP_CASES[::-1] * 2, TESTS[::-1] * 3)):
        feeds = made_up_feeds(spark, cases, tests)
        panel = {(r.State, r.Date.day): (r.confirmed, r.samples, r.doses) for r in plan.region_daily_panel(*feeds).collect()}
        assert panel == {
            ("A", 1): (10, None, None), ("A", 2): (10, 5, None), ("A", 3): (8, 5, None), ("A", 4): (8, 5, None),
            ("A", 5): (10, 5, None), ("A", 6): (12, 5, None), ("A", 7): (12, 5, None), ("A", 8): (12, 5, None),
            ("B", 2): (1, None, None), ("C", 1): (None, None, None)}
        falls = [tuple(r) for r in plan.falling_counts(*feeds).collect()]
        assert falls == [("Confirmed", "A", datetime.date(2021, 1, 3), 8, 10, 2)]


def test_last_panel_rows_agree_with_the_latest_reports(spark, small_dir):
    latest = {}
    for r in jobs.region_daily_panel(spark, small_dir).orderBy("Date").collect():
        latest[r.State] = r
    for r in jobs.latest_testing_per_region(spark, small_dir).collect():
        assert latest[r.State].samples == r.latest_samples
    for r in jobs.latest_vaccination_per_region(spark, small_dir).collect():
        assert (latest[r.State].doses, latest[r.State].individuals) == (r.latest_doses, r.latest_individuals)


def test_days_are_dealt_over_tasks_and_a_heavy_one_is_split(spark):
    rows = spark.range(9_000).select(F.when(F.col("id") >= 6_000, F.col("id") % 60).alias("d"), F.col("id").alias("Confirmed"))
    feed = rows.select(F.date_add(F.lit("2021-01-01").cast("date"), F.col("d").cast("int")).alias("Date"), "Confirmed")
    placed = plan.spread_days(feed, rows_per_task=500).withColumn("task", F.spark_partition_id())
    tasks = placed.groupBy("Date").agg(F.count_distinct("task").alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r.rows for r in tasks) == 9_000
    assert all(r.n > 3 if r.Date is None else r.n == 1 for r in tasks)
    assert placed.select("task").distinct().count() > 3
    assert placed.drop("task").exceptAll(feed).isEmpty()


def test_gaps_of_a_few_reports(spark):
    day = lambda d: datetime.date(2021, 1, d)
    for times in (1, 3):
        gaps = plan.reporting_gaps(*made_up_feeds(spark, MADE_UP_CASES[::-1] * times, TESTS * times)).collect()
        assert {tuple(r) for r in gaps} == {
            ("cases", "A", day(2), day(2), 1, False), ("cases", "B", day(3), day(7), 5, True),
            ("testing", "A", day(3), day(7), 5, False), ("testing", "C", day(2), day(8), 7, True)}
        assert len(gaps) == 4


def weekly_reports(totals, last_day=datetime.date(2021, 6, 30)):
    """Reports made up for the test: running totals per region, a week apart; None is a week without one."""
    return [(last_day - datetime.timedelta(weeks=len(row) - 1 - i), state, None, None, total)
            for state, row in totals.items() for i, total in enumerate(row) if total is not None]


def test_forecast_equals_a_direct_fit_and_ignores_the_last_week(spark):
    schema = "Date date, State string, Cured long, Deaths long, Confirmed long"
    totals = {"A": [0, 10, 30, 35, 80, 100, 190], "B": [5, 9, None, 20, 60, 50, 61], "C": [7, 9], "D": [3]}
    new = [[10, 20, 5, 45, 20], [4, 0, 11, 40, 0]]  # of A and B, without the last week
    x = np.array([(1, row[i - 1], row[i - 2]) for row in new for i in range(2, 5)], dtype=float)
    y = np.array([row[i] for row in new for i in range(2, 5)], dtype=float)
    a, b1, b2 = np.linalg.solve(x.T @ x + np.diag([0, 0.5, 0.5]), x.T @ y)
    first = {r.State: r for r in plan.forecast_region_cases(spark.createDataFrame(weekly_reports(totals), schema)).collect()}
    assert [first[s].last_week for s in "ABCD"] == [90, 1, 2, None]
    assert first["A"].next_week_predicted == pytest.approx(max(0, a + b1 * 90 + b2 * 20))
    assert first["A"].last_week_predicted == pytest.approx(max(0, a + b1 * 20 + b2 * 45))
    assert first["C"].next_week_predicted is None and first["D"].confirmed == 3
    totals["A"][-1] = 5000
    changed = plan.forecast_region_cases(spark.createDataFrame(weekly_reports(totals)[::-1] * 2, schema)).collect()
    assert len(changed) == 4
    for r in changed:
        assert r.last_week_predicted == pytest.approx(first[r.State].last_week_predicted)
    assert plan.forecast_region_cases(spark.createDataFrame([], schema)).isEmpty()
