"""Scores agree with a brute-force evaluation of the fitted model in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsmith.jobs import loans as loan_jobs
from tabsmith.jobs import passengers as passenger_jobs
from tabsmith.plans import loans, passengers


def test_survival_scores_match_numpy(spark, small_dir):
    fitted = passenger_jobs.fit_survival_model(spark, small_dir).fitted
    requests = passenger_jobs._requests(spark, small_dir)
    valid = passengers.validate_survival_requests(requests).where("valid")
    flat = passengers.model_inputs(valid, fitted.state, ["request_id"]).toPandas()
    x = flat[passengers.input_columns(fitted.state)].to_numpy(float)
    margin = fitted.model.intercept + x @ np.array(fitted.model.coefficients)
    want = dict(zip(flat.request_id, 1 / (1 + np.exp(-margin))))
    got = passengers.score_survival_requests(requests, fitted).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.probability == pytest.approx(want[r.request_id], rel=1e-12)
        assert r.prediction == int(np.log(r.probability / (1 - r.probability)) > 0)
        assert r.probability_text == f"{100 * r.probability:.2f}%"
        assert r.label == ("Survived" if r.prediction == 1 else "Did Not Survive")


def test_loan_scores_match_numpy(spark, small_dir):
    fitted = loan_jobs.fit_loan_model(spark, small_dir).fitted
    requests = loan_jobs._requests(spark, small_dir)
    valid = loans.validate_loan_requests(requests, fitted.maps).where("valid")
    feats = loans.applicant_features(valid, fitted.maps, "scoring", ["request_id"])
    flat = loans.expand_features(feats, ["request_id"]).toPandas()
    margin = fitted.model.intercept + flat[list(loans.FEATURES)].to_numpy(float) @ np.array(
        fitted.model.coefficients)
    want = dict(zip(flat.request_id, 1 / (1 + np.exp(-margin))))
    got = loans.score_loan_requests(requests, fitted).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.p_default == pytest.approx(want[r.request_id], rel=1e-12)
        assert r.p_safe == pytest.approx(1 - r.p_default, rel=1e-12)
        assert r.default_text == f"{100 * r.p_default:.2f}%"
        assert r.safe_text == f"{100 * r.p_safe:.2f}%"


def test_unlabelled_rows_with_missing_features_get_no_score(spark, small_dir):
    scores = passenger_jobs.score_unlabelled_passengers(spark, small_dir)
    raw = (spark.read.parquet(f"{small_dir}/passengers.parquet")
           .where("Survived IS NULL").dropDuplicates(["PassengerId"]))
    missing_fare = {r.PassengerId for r in raw.where(F.col("Fare").isNull()).collect()}
    rows = {r.PassengerId: r for r in scores.collect()}
    assert set(rows) == {r.PassengerId for r in raw.select("PassengerId").collect()}
    for pid in missing_fare:
        assert rows[pid].probability is None and rows[pid].prediction is None


def test_calibration_bands_cover_the_scored_test_side(spark, small_dir):
    bands = passenger_jobs.survival_calibration_by_band(spark, small_dir).collect()
    acc = passenger_jobs.survival_holdout_accuracy(spark, small_dir).first()
    assert sum(b.passengers for b in bands) == acc.n_test
    for b in bands:
        assert b.band_start <= b.mean_probability <= b.band_start + 0.1 + 1e-12
        assert 0.0 <= b.survival_rate <= 1.0
