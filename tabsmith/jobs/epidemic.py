"""Epidemic feed jobs: cleaning, audits and reports over the raw daily feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.plans import epidemic as plan
from tabsmith.session import fresh_path
from tabsmith.sources.readers import read_table


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.clean_case_feed(read_table(spark, data_dir, "case_reports"))


def clean_case_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the case feed and write it as a table partitioned by report date."""
    path = fresh_path(spark, "tables", "clean_case_feed")
    return plan.write_feed(_cases(spark, data_dir), path, partition_by_date=True)


def clean_testing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the testing feed (failing on a malformed date) and write it as a table."""
    path = fresh_path(spark, "tables", "clean_testing_feed")
    return plan.write_feed(plan.clean_testing_feed(read_table(spark, data_dir, "testing_reports")), path)


def clean_vaccination_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the vaccination feed and write it as a table."""
    path = fresh_path(spark, "tables", "clean_vaccination_feed")
    return plan.write_feed(
        plan.clean_vaccination_feed(read_table(spark, data_dir, "vaccination_reports")), path)


def canonical_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.region_name_table(read_table(spark, data_dir, "case_reports"),
                                  read_table(spark, data_dir, "testing_reports"),
                                  read_table(spark, data_dir, "vaccination_reports"))


def feed_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.feed_date_audit(read_table(spark, data_dir, "case_reports"),
                                read_table(spark, data_dir, "testing_reports"),
                                read_table(spark, data_dir, "vaccination_reports"))


def coerce_count_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.coerce_count_text(read_table(spark, data_dir, "case_reports"))


def national_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    vaccination = plan.clean_vaccination_feed(read_table(spark, data_dir, "vaccination_reports"))
    return plan.national_summary(_cases(spark, data_dir), vaccination)


def region_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.region_case_series(_cases(spark, data_dir))


def region_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.region_list(_cases(spark, data_dir))


def latest_testing_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "testing_reports")
    return plan.latest_testing_per_region(plan.clean_testing_feed(raw, fill_missing=False))


def latest_vaccination_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "vaccination_reports")
    return plan.latest_vaccination_per_region(plan.clean_vaccination_feed(raw, fill_missing=False))


def latest_day_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.latest_day_reports(_cases(spark, data_dir))


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.daily_new_cases(_cases(spark, data_dir))


def rolling_week_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.rolling_week_new_cases(_cases(spark, data_dir))


def national_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.national_daily_totals(_cases(spark, data_dir))


def fatality_ratio_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.fatality_ratio_by_region(_cases(spark, data_dir))


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "vaccination_reports")
    return plan.rollup_reconciliation(plan.clean_vaccination_feed(raw, keep_rollup=True))


def testing_vaccination_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest samples, doses and individuals per region side by side, most tested first."""
    testing = plan.clean_testing_feed(read_table(spark, data_dir, "testing_reports"),
                                      fill_missing=False)
    vaccination = plan.clean_vaccination_feed(
        read_table(spark, data_dir, "vaccination_reports"), fill_missing=False)
    return plan.testing_vaccination_summary(testing, vaccination)


def _unfilled_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cases, tests and vaccinations with unknown counts left null."""
    return (plan.clean_case_feed(read_table(spark, data_dir, "case_reports"), fill_missing=False),
            plan.clean_testing_feed(read_table(spark, data_dir, "testing_reports"), fill_missing=False),
            plan.clean_vaccination_feed(read_table(spark, data_dir, "vaccination_reports"), fill_missing=False))


def region_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known cases, tests and vaccinations of every region on each reported day."""
    return plan.region_daily_panel(*_unfilled_feeds(spark, data_dir))


def falling_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative counts that lie below what the region had already reported."""
    return plan.falling_counts(*_unfilled_feeds(spark, data_dir))


def reporting_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days without a report, per feed and region."""
    return plan.reporting_gaps(*_unfilled_feeds(spark, data_dir))


def forecast_region_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases predicted for every region's coming week, and for its last known one."""
    return plan.forecast_region_cases(
        plan.clean_case_feed(read_table(spark, data_dir, "case_reports"), fill_missing=False))


def default_region_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case series of the default region of the region list, in date order."""
    cases = _cases(spark, data_dir)
    # ``default`` is a global aggregate: exactly one row.
    default = plan.default_region(cases).select(F.col("default_region").alias("State"))
    series = plan.region_case_series(cases, ordered=False)
    return (series.join(F.broadcast(default), "State", "left_semi")
            .orderBy(F.col("Date").asc_nulls_last()))
