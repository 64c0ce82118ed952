"""Passenger survival jobs: intake, features, split, model, requests and reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.operators.encode import dummies_long, level_row
from tabsmith.operators.impute import mode_value
from tabsmith.operators.lookups import attach_scalar, checked_broadcast
from tabsmith.operators.split import stratified_split
from tabsmith.plans import passengers as plan
from tabsmith.session import materialize, output_path
from tabsmith.sources.readers import read_table


def _passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _passengers(spark, data_dir).where(F.col("Survived").isNotNull())


def _distinct_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.dedupe_passengers(_labelled(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival requests, one row per request_id (resubmissions are identical copies)."""
    return read_table(spark, data_dir, "survival_requests").dropDuplicates(["request_id"])


@dataclass
class SurvivalTraining:
    split: DataFrame
    fitted: plan.SurvivalModel

    def side(self, name: str) -> DataFrame:
        return self.split.where(F.col("split") == name)


def fit_survival_model(spark: SparkSession, data_dir: str, output: str | None = None) -> SurvivalTraining:
    """Fit state on labelled rows, split them, fit on complete training rows, save.

    ``SurvivalModel.load(spark, output)`` reads the fitted state again. Without ``output`` it
    goes to a new folder under the shared one.
    """
    labelled = _labelled(spark, data_dir)
    state = plan.fit_survival_state(labelled)
    flat = plan.model_inputs(labelled, state, ["PassengerId", "Survived"])
    split = materialize(stratified_split(flat, "Survived", "PassengerId"), "survival_split")
    train = split.where((F.col("split") == "train") & plan.complete_rows(state))
    model = plan.train_survival(train, state)
    path = output_path(spark, output, "fitted", "survival_model")
    plan.SurvivalModel(state, model).save(spark, path)
    return SurvivalTraining(split, plan.SurvivalModel.load(spark, path))


def ingest_passengers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Deduplicated manifest with issues; writes ``output``/typed and ``output``/quality_report."""
    checked = plan.ingest_passengers(_passengers(spark, data_dir))
    path = output_path(spark, output, "tables", "passengers")
    checked.write.parquet(f"{path}/typed")
    typed = spark.read.parquet(f"{path}/typed")
    typed.where(F.size("issues") > 0).write.parquet(f"{path}/quality_report")
    return typed.select(*plan.PASSENGER_COLUMNS, "issues")


def dedupe_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.dedupe_passengers(_passengers(spark, data_dir))


def passenger_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.title_columns(_passengers(spark, data_dir)).select(
        "PassengerId", "Name", "raw_title", "title")


def impute_passenger_age(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _passengers(spark, data_dir)
    medians = plan.age_medians(df).select(
        F.col("Sex").alias("_s"), F.col("Pclass").alias("_p"), "median")
    joined = df.join(checked_broadcast(medians),
                     (F.col("Sex") == F.col("_s")) & (F.col("Pclass") == F.col("_p")), "left")
    return joined.select("PassengerId", "Sex", "Pclass", "Age",
                         F.coalesce("Age", "median").alias("Age_filled"))


def impute_embarked_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _passengers(spark, data_dir)
    return attach_scalar(df, mode_value(df, "Embarked")).select(
        "PassengerId", "Embarked", F.coalesce("Embarked", "mode").alias("Embarked_filled"))


def port_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _passengers(spark, data_dir)
    filled = attach_scalar(df, mode_value(df, "Embarked")).select(
        "PassengerId", F.coalesce("Embarked", "mode").alias("port"))
    return dummies_long(filled, ["PassengerId"], F.col("port"), level_row(filled, "port"))


def title_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    titled = plan.title_columns(_passengers(spark, data_dir))
    return dummies_long(titled, ["PassengerId"], F.col("title"), level_row(titled, "title"))


def family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _passengers(spark, data_dir)
    cols = plan.family_columns(plan.family_size(F.col("SibSp"), F.col("Parch")), F.col("Fare"))
    return df.select("PassengerId", *[c.alias(n) for n, c in cols.items()])


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _passengers(spark, data_dir)
    return plan.passenger_features(df, plan.fit_survival_state(df))


def stratified_split_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _labelled(spark, data_dir).select("PassengerId", "Survived")
    return stratified_split(labelled, "Survived", "PassengerId")


def train_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = fit_survival_model(spark, data_dir).fitted
    return fitted.model.to_frame(spark).select("feature", "coefficient")


def survival_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    training = fit_survival_model(spark, data_dir)
    state, model = training.fitted.state, training.fitted.model
    complete = plan.complete_rows(state)
    flat = dict(zip(state.feature_names(), [F.col(x) for x in plan.input_columns(state)]))
    pred = (model.margin(flat) > 0).cast("int")
    train = training.side("train").agg(F.count(F.when(complete, 1)).alias("n_train"))
    test = training.side("test").agg(
        F.count(F.when(complete, 1)).alias("n_test"),
        F.count(F.when(~complete, 1)).alias("n_skipped"),
        F.avg(F.when(complete, (pred == F.col("Survived")).cast("double"))).alias("accuracy"))
    return train.crossJoin(test).select("n_train", "n_test", "n_skipped", "accuracy")


def survival_feature_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.fitted_items(plan.fit_survival_state(_labelled(spark, data_dir)))


def validate_survival_requests(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Checked requests, also written to ``output``/checked, invalid ones to ``output``/quarantine."""
    checked = plan.validate_survival_requests(_requests(spark, data_dir))
    path = output_path(spark, output, "tables", "survival_requests_checked")
    checked.write.parquet(f"{path}/checked")
    written = spark.read.parquet(f"{path}/checked")
    written.where(~F.col("valid")).write.parquet(f"{path}/quarantine")
    return written.select("request_id", "submitted_at", "errors", "valid")


def score_survival_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = fit_survival_model(spark, data_dir).fitted
    return plan.score_survival_requests(_requests(spark, data_dir), fitted)


def survival_request_outcomes_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = fit_survival_model(spark, data_dir).fitted
    scores = plan.score_survival_requests(_requests(spark, data_dir), fitted,
                                          keep=("Pclass", "Sex"))
    return scores.groupBy("Pclass", "Sex").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("probability").alias("mean_probability"),
        F.count(F.when(F.col("prediction") == 1, 1)).alias("predicted_survivors"))


def score_unlabelled_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = fit_survival_model(spark, data_dir).fitted
    unlabelled = plan.dedupe_passengers(
        _passengers(spark, data_dir).where(F.col("Survived").isNull()))
    return plan.score_rows(unlabelled, fitted, ["PassengerId"]).select(
        "PassengerId", "probability", "prediction")


def survival_rate_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _distinct_labelled(spark, data_dir)
    return (df.groupBy("Pclass", plan.sex_code(F.col("Sex")).alias("sex_code"))
            .agg(F.count(F.lit(1)).alias("passengers"),
                 F.count(F.when(F.col("Survived") == 1, 1)).alias("survivors"))
            .withColumn("survival_rate", F.col("survivors") / F.col("passengers")))


def survival_rate_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    df = plan.title_columns(_distinct_labelled(spark, data_dir))
    return (df.groupBy("title")
            .agg(F.count(F.lit(1)).alias("passengers"),
                 F.count(F.when(F.col("Survived") == 1, 1)).alias("survivors"))
            .withColumn("survival_rate", F.col("survivors") / F.col("passengers")))


def approx_age_median_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median age per (Sex, Pclass) from a mergeable quantile sketch (rank error 1e-4)."""
    df = _passengers(spark, data_dir).where(
        F.col("Sex").isNotNull() & F.col("Pclass").isNotNull() & F.col("Age").isNotNull())
    return df.groupBy("Sex", "Pclass").agg(
        F.count(F.lit(1)).alias("n_known"),
        F.percentile_approx("Age", 0.5, 10_000).alias("approx_median"))


def survival_calibration_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out calibration: per band of predicted probability (width 0.1), the scored
    test passengers, their mean predicted probability and their observed survival rate.

    Fixed-width bands need no ranking of the whole test side, so this stays one
    partial aggregate however many passengers are scored.
    """
    training = fit_survival_model(spark, data_dir)
    state, model = training.fitted.state, training.fitted.model
    flat = dict(zip(state.feature_names(), [F.col(x) for x in plan.input_columns(state)]))
    test = training.side("test").where(plan.complete_rows(state))
    scored = test.withColumn("_p", F.lit(1.0) / (F.lit(1.0) + F.exp(-model.margin(flat))))
    band = F.least(F.floor(F.col("_p") * 10), F.lit(9)) / 10
    return (scored.groupBy(band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("passengers"),
                 F.avg("_p").alias("mean_probability"),
                 F.avg(F.col("Survived").cast("double")).alias("survival_rate")))
