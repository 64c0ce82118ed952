"""Requests are decided from saved state alone, and explained from the means saved with it."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tabsmith.jobs import loans, passengers
from tabsmith.jobs.saved_models import decide_requests, save_models
from tabsmith.operators.logistic import LogisticModel
from tabsmith.operators.published import IncompleteState, load_published, publish
from tabsmith.plans import loans as loan_plan
from tabsmith.plans.loans import LoanRiskModel


@pytest.fixture(scope="module")
def saved(spark, small_dir, tmp_path_factory):
    return save_models(spark, small_dir, str(tmp_path_factory.mktemp("models") / "m"))


@pytest.fixture(scope="module")
def requests_dir(small_dir, tmp_path_factory):
    """The request tables only: no passengers, no applicants."""
    folder = tmp_path_factory.mktemp("requests")
    for name in ("survival_requests", "loan_requests"):
        shutil.copy(f"{small_dir}/{name}.parquet", folder)
    return str(folder)


def test_later_run_decides_like_the_jobs_that_fit(spark, small_dir, saved, requests_dir):
    got = {(r.kind, r.request_id): r for r in decide_requests(spark, requests_dir, saved).collect()}
    want = {}
    fitted = LoanRiskModel.load(spark, f"{saved}/loan")
    for r in loan_plan.validate_loan_requests(loans._requests(spark, small_dir), fitted.maps).collect():
        want["loan", r.request_id] = (r.valid,)
    for r in passengers.validate_survival_requests(spark, small_dir).collect():
        want["survival", r.request_id] = (r.valid,)
    for r in loans.score_loan_requests(spark, small_dir).collect():
        want["loan", r.request_id] += (r.p_default, r.prediction, r.label)
    for r in passengers.score_survival_requests(spark, small_dir).collect():
        want["survival", r.request_id] += (r.probability, r.prediction, r.label)
    assert got.keys() == want.keys()
    for key, row in got.items():
        if not row.valid:
            assert want[key] == (False,) and tuple(row)[3:] == (None, None, None)
        else:
            valid, probability, prediction, label = want[key]
            assert valid and row.probability == pytest.approx(probability, rel=1e-6)
            assert (row.prediction, row.label) == (prediction, label)
    assert {r.valid for r in got.values()} == {True, False}


@pytest.mark.parametrize("part", ["loan/maps", "loan/coefficients", "loan/manifest", "survival/medians",
                                  "survival/levels", "survival/coefficients", "survival/manifest"])
def test_missing_state_fails_the_later_run(spark, saved, requests_dir, tmp_path, part):
    shutil.copytree(saved, tmp_path / "m", ignore=lambda folder, names: [
        n for n in names if Path(folder, n) == Path(saved, part)])
    with pytest.raises(IncompleteState):
        decide_requests(spark, requests_dir, str(tmp_path / "m"))


def test_changed_state_is_noticed(spark, tmp_path):
    path = str(tmp_path / "state")
    publish(spark, path, {"a": spark.range(50), "b": spark.range(0)})
    assert load_published(spark, path, ["a", "b"])["a"].count() == 50
    spark.range(1, 51).write.mode("overwrite").parquet(f"{path}/a")
    with pytest.raises(IncompleteState, match="a is not the table"):
        load_published(spark, path, ["a"])


def test_contributions_sum_to_the_distance_from_the_mean_margin(spark, small_dir):
    training = loans.fit_loan_model(spark, small_dir)
    fitted = training.fitted
    requests = loans._requests(spark, small_dir)
    rows = loan_plan.explain_loan_requests(requests, fitted)
    assert rows.columns == ["request_id", "feature", "value", "contribution"]
    total = {r.request_id: (r.n, r.total) for r in rows.groupBy("request_id").agg(
        F.count("*").alias("n"), F.sum("contribution").alias("total")).collect()}
    train = loan_plan.applicant_features(training.train, fitted.maps, "training")
    mean = train.agg(F.avg(fitted.margin())).first()[0]
    margins = loan_plan.request_features(requests, fitted, ["request_id"]).select("request_id", fitted.margin().alias("m")).collect()
    assert total.keys() == {r.request_id for r in margins} and total
    for r in margins:
        n, contributions = total[r.request_id]
        assert n == len(loan_plan.FEATURES)
        assert contributions == pytest.approx(r.m - mean, rel=1e-6, abs=1e-8)
    one = requests.where(F.col("request_id") == margins[0].request_id)
    assert loan_plan.explain_loan_requests(one, fitted).exceptAll(rows).isEmpty()


def test_a_model_without_means_explains_nothing():
    with pytest.raises(ValueError, match="means"):
        LogisticModel(("a",), (1.0,), 0.0).contributions()
