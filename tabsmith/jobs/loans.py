"""Loan risk jobs: intake, split, fitted maps, features, model, validation and scoring."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.operators.split import fold_of, stratified_split
from tabsmith.plans import loans as plan
from tabsmith.session import fresh_path, materialize, output_path
from tabsmith.sources.readers import read_table

APPLICANT_COLUMNS = ["Id", "Income", "Age", "Experience", "Married_Single", "House_Ownership",
                     "Car_Ownership", "Profession", "CITY", "STATE", "CURRENT_JOB_YRS",
                     "CURRENT_HOUSE_YRS", "Risk_Flag"]
FEATURE_OUTPUT = ["Id", "Risk_Flag", "Income", "Age", "Experience", "Married", "Car",
                  "CURRENT_JOB_YRS", "CURRENT_HOUSE_YRS", "House_owned", "House_rented",
                  "prof_groups", "state_risk", "state_high_risk", "city_risk", "city_high_risk"]


@dataclass
class LoanTraining:
    """The split applicants and everything fitted on the training side."""

    split: DataFrame
    fitted: plan.LoanRiskModel | None = None

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test").drop("split")


def split_applicants(spark: SparkSession, data_dir: str) -> LoanTraining:
    """Split the applicants; later steps read only the columns they use."""
    applicants = read_table(spark, data_dir, "applicants")
    return LoanTraining(stratified_split(applicants, "Risk_Flag", "Id"))


def fit_maps(spark: SparkSession, training: LoanTraining) -> tuple[DataFrame, int]:
    """Fit the STATE and CITY maps, write them as fitted state and read them back."""
    path = fresh_path(spark, "fitted", "loan_risk_maps")
    plan.fit_risk_maps(training.train).write.parquet(path)
    maps = spark.read.parquet(path)
    return maps, maps.count()


def fit_loan_model(spark: SparkSession, data_dir: str, output: str | None = None) -> LoanTraining:
    """Split, fit maps and the model; save the fitted state; return all of it.

    ``LoanRiskModel.load(spark, output)`` reads the state again. Without ``output`` it goes
    to a new folder under the shared one.
    """
    return fit_training(spark, split_applicants(spark, data_dir), output)


def fit_training(spark: SparkSession, training: LoanTraining, output: str | None = None) -> LoanTraining:
    """Fit maps and the model on the train side of ``training``, and save them."""
    maps, rows = fit_maps(spark, training)
    feats = plan.applicant_features(training.train, maps, "training", map_rows=rows)
    model = plan.train_loan_model(feats)
    fitted = plan.LoanRiskModel(maps, model, rows)
    path = output_path(spark, output, "fitted", "loan_risk_model")
    fitted.save(path)
    training.fitted = plan.LoanRiskModel.load(spark, path)
    return training


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan requests, one row per request_id (resubmissions are identical copies)."""
    return read_table(spark, data_dir, "loan_requests").dropDuplicates(["request_id"])


def ingest_applicants(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed applicants with their issues; writes ``output``/typed and ``output``/quality_report."""
    checked = plan.ingest_applicants(read_table(spark, data_dir, "applicants"))
    path = output_path(spark, output, "tables", "applicants")
    checked.write.parquet(f"{path}/typed")
    typed = spark.read.parquet(f"{path}/typed")
    typed.where(F.size("issues") > 0).write.parquet(f"{path}/quality_report")
    return typed.select(*APPLICANT_COLUMNS, "issues")


def stratified_split_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_applicants(spark, data_dir).split.select("Id", "Risk_Flag", "split")


def loan_risk_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    maps, _ = fit_maps(spark, split_applicants(spark, data_dir))
    return maps.select("level", "key", "n", "default_rate")


def applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    training = split_applicants(spark, data_dir)
    maps, rows = fit_maps(spark, training)
    return plan.applicant_features(training.train, maps, "training", map_rows=rows).select(
        *FEATURE_OUTPUT)


def applicant_features_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    training = split_applicants(spark, data_dir)
    maps, rows = fit_maps(spark, training)
    return plan.applicant_features(training.test, maps, "scoring", map_rows=rows).select(
        *FEATURE_OUTPUT)


def train_loan_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = fit_loan_model(spark, data_dir).fitted
    return fitted.model.to_frame(spark).select("feature", "coefficient")


def _holdout(training: LoanTraining) -> DataFrame:
    fitted = training.fitted
    feats = plan.applicant_features(training.test, fitted.maps, "scoring",
                                    map_rows=fitted.map_rows)
    return feats.withColumn("_pred", (fitted.margin() > 0).cast("int"))


def score_past_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of every past applicant, by a model that never saw the applicant's outcome."""
    return score_out_of_fold(spark, read_table(spark, data_dir, "applicants"))


def score_out_of_fold(spark: SparkSession, applicants: DataFrame, folds: int = 5) -> DataFrame:
    """Score each fold of ``applicants`` with maps and a model fitted on the other folds alone.

    The fold depends on the Id only. The folds are fitted one after the other, each on Spark;
    a fold whose model would have no applicants to learn from is an error.
    """
    placed = materialize(applicants.withColumn("fold", fold_of("Id", folds)), "applicants-by-fold")
    scored = []
    for fold in range(folds):
        side = F.when(F.col("fold") == fold, "test").otherwise("train")
        training = fit_training(spark, LoanTraining(placed.withColumn("split", side)))
        keep = ["Id", "Risk_Flag", "fold"]
        features = plan.applicant_features(training.test, training.fitted.maps, "scoring", keep, training.fitted.map_rows)
        scored.append(plan.score_features(features, training.fitted, keep).select(*keep, "p_default"))
    return reduce(DataFrame.unionAll, scored)


def loan_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    training = fit_loan_model(spark, data_dir)
    scored = _holdout(training)
    counts = training.split.groupBy().agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"))
    test = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("_pred") == 1, 1)).alias("positives_predicted"),
        F.avg((F.col("_pred") == F.col("Risk_Flag")).cast("double")).alias("accuracy"))
    return counts.crossJoin(test).select("n_train", "n_test", "positives_predicted", "accuracy")


def default_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    training = split_applicants(spark, data_dir)
    maps, rows = fit_maps(spark, training)
    scored = plan.target_encode(training.test, maps, "scoring", rows)
    return (scored.groupBy(plan.risk_zone(F.col("state_score")).alias("state_zone"),
                           plan.risk_zone(F.col("city_score")).alias("city_zone"))
            .agg(F.count(F.lit(1)).alias("applicants"),
                 F.count(F.when(F.col("Risk_Flag") == 1, 1)).alias("defaults"))
            .withColumn("default_rate", F.col("defaults") / F.col("applicants")))


def validate_loan_requests(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Checked requests, also written to ``output``/checked, invalid ones to ``output``/quarantine."""
    training = split_applicants(spark, data_dir)
    maps, rows = fit_maps(spark, training)
    checked = plan.validate_loan_requests(_requests(spark, data_dir), maps, rows)
    path = output_path(spark, output, "tables", "loan_requests_checked")
    checked.write.parquet(f"{path}/checked")
    written = spark.read.parquet(f"{path}/checked")
    written.where(~F.col("valid")).write.parquet(f"{path}/quarantine")
    return written.select("request_id", "submitted_at", "errors", "valid")


def score_loan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = fit_loan_model(spark, data_dir).fitted
    return plan.score_loan_requests(_requests(spark, data_dir), fitted)


def loan_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the distinct loan requests have moved away from the past applicants, by feature."""
    return plan.request_drift(read_table(spark, data_dir, "applicants"), _requests(spark, data_dir))


def loan_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored request and model feature: how much it raised or lowered the default risk."""
    return plan.explain_loan_requests(_requests(spark, data_dir), fit_loan_model(spark, data_dir).fitted)


def target_encode_training(spark: SparkSession, data_dir: str) -> DataFrame:
    training = split_applicants(spark, data_dir)
    maps, rows = fit_maps(spark, training)
    return plan.target_encode(training.train, maps, "training", rows).select(
        "Id", "state_score", "city_score")


def target_encode_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    training = split_applicants(spark, data_dir)
    maps, rows = fit_maps(spark, training)
    return plan.target_encode(_requests(spark, data_dir), maps, "scoring", rows).select(
        "request_id", "state_score", "city_score")


def risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    maps, _ = fit_maps(spark, split_applicants(spark, data_dir))
    return maps.select("level", "key", "default_rate",
                       plan.risk_zone(F.col("default_rate")).alias("zone"))


def profession_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    applicants = read_table(spark, data_dir, "applicants")
    return applicants.select("Id", "Profession",
                             plan.profession_group(F.col("Profession")).alias("group"))


def profession_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.profession_dummies(read_table(spark, data_dir, "applicants"))


def household_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.household_codes(read_table(spark, data_dir, "applicants"))


def default_rate_by_profession_group(spark: SparkSession, data_dir: str) -> DataFrame:
    applicants = read_table(spark, data_dir, "applicants")
    return (applicants.groupBy(plan.profession_group(F.col("Profession")).alias("group"))
            .agg(F.count(F.lit(1)).alias("applicants"),
                 F.count(F.when(F.col("Risk_Flag") == 1, 1)).alias("defaults"))
            .withColumn("default_rate", F.col("defaults") / F.col("applicants")))


def approx_distinct_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct cities per state (1% relative standard error)."""
    applicants = read_table(spark, data_dir, "applicants").where(F.col("STATE").isNotNull())
    return applicants.groupBy("STATE").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.approx_count_distinct("CITY", rsd=0.01).alias("approx_cities"))


INCOME_QUANTILES = (0.25, 0.5, 0.75)


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income quartiles per class from a mergeable quantile sketch (rank error 1e-4)."""
    applicants = read_table(spark, data_dir, "applicants")
    per_class = applicants.groupBy("Risk_Flag").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.percentile_approx("Income", list(INCOME_QUANTILES), 10_000).alias("_q"))
    return per_class.select(
        "Risk_Flag",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in INCOME_QUANTILES]).alias("q"),
                              F.col("_q").alias("income"))),
        "applicants").select("Risk_Flag", "q", "applicants", "income")


def loan_request_risk_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = fit_loan_model(spark, data_dir).fitted
    scores = plan.score_loan_requests(_requests(spark, data_dir), fitted, keep=("STATE",))
    return scores.groupBy("STATE").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("p_default").alias("mean_p_default"),
        F.avg(F.col("prediction").cast("double")).alias("high_risk_share"))


def loan_holdout_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives of the loan model on held-out applicants.

    Accuracy alone hides how few defaults the model flags; these counts show it.
    """
    scored = _holdout(fit_loan_model(spark, data_dir))
    actual, pred = F.col("Risk_Flag") == 1, F.col("_pred") == 1
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(actual & pred, 1)).alias("true_positives"),
        F.count(F.when(~actual & pred, 1)).alias("false_positives"),
        F.count(F.when(~actual & ~pred, 1)).alias("true_negatives"),
        F.count(F.when(actual & ~pred, 1)).alias("false_negatives"))
