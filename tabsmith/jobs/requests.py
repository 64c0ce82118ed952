"""Reports over both kinds of scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.jobs.loans import fit_maps, split_applicants
from tabsmith.plans import loans, passengers
from tabsmith.sources.readers import read_table


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def rejections_by_day(checked: DataFrame, kind: str) -> DataFrame:
    """Per day: the day's total ('' field) and one row per failing field."""
    rows = checked.select(utc_day(F.col("submitted_at")).alias("day"), "errors")
    fields = rows.select("day", F.explode("errors").alias("field"))
    totals = rows.groupBy("day").agg(F.count(F.lit(1)).alias("requests"),
                                     F.count(F.when(F.size("errors") > 0, 1)).alias("rejected"))
    per_field = fields.groupBy("day", "field").agg(F.count(F.lit(1)).alias("rejected"))
    # ``totals`` has one row per day: small, and joined to at most one row per field.
    field_rows = per_field.join(F.broadcast(totals.select("day", "requests")), "day")
    out = totals.select("day", F.lit("").alias("field"), "requests", "rejected").unionByName(
        field_rows.select("day", "field", "requests", "rejected"))
    return out.select(F.lit(kind).alias("kind"), "day", "field", "requests", "rejected",
                      (F.col("rejected") / F.col("requests")).alias("rejected_share"))


def request_rejections_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    survival = read_table(spark, data_dir, "survival_requests").dropDuplicates(["request_id"])
    loan = read_table(spark, data_dir, "loan_requests").dropDuplicates(["request_id"])
    maps, rows = fit_maps(spark, split_applicants(spark, data_dir))
    return rejections_by_day(passengers.validate_survival_requests(survival), "survival").unionByName(
        rejections_by_day(loans.validate_loan_requests(loan, maps, rows), "loan"))
