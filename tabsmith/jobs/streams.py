"""Streaming jobs over whole input tables, each with its own checkpoint and output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsmith.jobs.loans import fit_loan_model
from tabsmith.jobs.passengers import fit_survival_model
from tabsmith.session import fresh_path
from tabsmith.streaming import jobs as streams


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_path(spark, "streams", name)
    return f"{root}/output", f"{root}/checkpoint"


def ingest_case_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _paths(spark, "case_feed")
    return streams.run_case_feed_ingest(spark, data_dir, output, checkpoint)


def latest_region_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _paths(spark, "latest_region_counts")
    return streams.run_latest_region_counts(spark, data_dir, output, checkpoint)


def dedupe_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _paths(spark, "requests")
    return streams.run_request_dedupe(spark, data_dir, output, checkpoint)


def request_volume_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    output, checkpoint = _paths(spark, "request_volume")
    return streams.run_request_volume(spark, data_dir, output, checkpoint)


def score_survival_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = fit_survival_model(spark, data_dir).fitted
    output, checkpoint = _paths(spark, "survival_scores")
    return streams.run_survival_scoring(spark, data_dir, fitted, output,
                                        f"{output}_quarantine", checkpoint)


def score_loan_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = fit_loan_model(spark, data_dir).fitted
    output, checkpoint = _paths(spark, "loan_scores")
    return streams.run_loan_scoring(spark, data_dir, fitted, output,
                                    f"{output}_quarantine", checkpoint)
