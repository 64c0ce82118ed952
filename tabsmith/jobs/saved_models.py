"""Fitting both models in one run and deciding requests in later runs from the saved state.

The later runs read no training table and fit nothing, so they give the same answers however
much those tables have changed since, and they fail rather than score with half a state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.jobs.loans import fit_loan_model
from tabsmith.jobs.passengers import fit_survival_model
from tabsmith.plans.loans import LoanRiskModel, decide_loan_requests
from tabsmith.plans.passengers import SurvivalModel, decide_survival_requests
from tabsmith.session import output_path
from tabsmith.sources.readers import read_table


def save_models(spark: SparkSession, data_dir: str, output: str | None = None) -> str:
    """Fit both models on ``data_dir`` and save them; returns the folder, ``output`` if given."""
    path = output_path(spark, output, "fitted", "models")
    fit_survival_model(spark, data_dir, f"{path}/survival")
    fit_loan_model(spark, data_dir, f"{path}/loan")
    return path


def decide_requests(spark: SparkSession, data_dir: str, models: str) -> DataFrame:
    """Every distinct request of both kinds, checked and scored with the state at ``models``."""
    def distinct(table: str) -> DataFrame:
        return read_table(spark, data_dir, table).dropDuplicates(["request_id"])

    survival = decide_survival_requests(distinct("survival_requests"), SurvivalModel.load(spark, f"{models}/survival"))
    loan = decide_loan_requests(distinct("loan_requests"), LoanRiskModel.load(spark, f"{models}/loan"))
    return (survival.select(F.lit("survival").alias("kind"), "*")
            .unionByName(loan.select(F.lit("loan").alias("kind"), "*")))


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both models, then decide all requests from what was saved."""
    return decide_requests(spark, data_dir, save_models(spark, data_dir))
