"""Logistic fits reach the optimum of the stated objective; scores follow the margin."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsmith.jobs import loans as loan_jobs
from tabsmith.jobs import passengers as passenger_jobs
from tabsmith.operators import logistic
from tabsmith.operators.logistic import LogisticModel, fit_logistic, predict, sigmoid
from tabsmith.plans import loans, passengers
from tabsmith.sources.readers import read_table


def newton_optimum(x, y, C=1.0, penalize_intercept=False):
    """Minimise 0.5 * ||w||^2 (+ b^2) + C * sum(log-loss) by Newton steps, in NumPy."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    scale = np.abs(xb).max(axis=0)
    scale[scale == 0] = 1.0
    z = xb / scale
    pen = np.ones(d + 1)
    if not penalize_intercept:
        pen[-1] = 0.0
    prec = pen / scale ** 2
    v = np.zeros(d + 1)
    for _ in range(200):
        p = 1 / (1 + np.exp(-(z @ v)))
        g = prec * v + C * z.T @ (p - y)
        h = np.diag(prec) + C * (z * (p * (1 - p))[:, None]).T @ z
        step = np.linalg.solve(h, g)
        v -= step
        if np.max(np.abs(step)) < 1e-15:
            break
    w = v / scale
    return w[:-1], w[-1]


def assert_close(model, w, b, rel=1e-6, abs_=1e-9):
    got = np.array(list(model.coefficients) + [model.intercept])
    want = np.append(w, b)
    assert np.all(np.abs(got - want) <= np.maximum(rel * np.abs(want), abs_)), (got, want)


@pytest.mark.parametrize("penalize", [False, True])
def test_fit_matches_newton_on_small_rows(spark, penalize):
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.normal(size=300), rng.integers(0, 2, 300), rng.normal(5e5, 2e5, 300)])
    y = (rng.random(300) < 1 / (1 + np.exp(-(0.8 * x[:, 0] - x[:, 1])))).astype(float)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)],
                               "a double, b double, c double, y double")
    model = fit_logistic(df, ["a", "b", "c"], "y", C=1.0, penalize_intercept=penalize)
    w, b = newton_optimum(x, y, penalize_intercept=penalize)
    assert_close(model, w, b)


def test_weights_equal_repeated_rows(spark):
    rows = [(0.0, 0.0), (1.0, 1.0), (2.0, 1.0), (3.0, 0.0), (4.0, 1.0)]
    repeated = spark.createDataFrame(rows + rows[1:3], "x double, y double")
    weighted = spark.createDataFrame([(x, y, 2.0 if i in (1, 2) else 1.0)
                                      for i, (x, y) in enumerate(rows)],
                                     "x double, y double, w double")
    a = fit_logistic(repeated, ["x"], "y")
    b = fit_logistic(weighted, ["x"], "y", weight_col="w")
    assert a.coefficients[0] == pytest.approx(b.coefficients[0], rel=1e-9)
    assert a.intercept == pytest.approx(b.intercept, rel=1e-9)


def test_margin_zero_predicts_zero(spark):
    df = spark.createDataFrame([(0.0,), (1e-9,), (-1e-9,)], "m double")
    got = [r[0] for r in df.select(predict(F.col("m"))).collect()]
    assert got == [0, 1, 0]
    assert df.select(sigmoid(F.lit(0.0))).first()[0] == 0.5


def test_loan_model_is_the_optimum(spark, small_dir):
    training = loan_jobs.split_applicants(spark, small_dir)
    maps, rows = loan_jobs.fit_maps(spark, training)
    feats = loans.applicant_features(training.train, maps, "training", map_rows=rows)
    flat = loans.expand_features(feats, ["Id", "Risk_Flag"]).toPandas()
    model = loans.train_loan_model(feats)
    w, b = newton_optimum(flat[list(loans.FEATURES)].to_numpy(float),
                          flat["Risk_Flag"].to_numpy(float), penalize_intercept=True)
    assert_close(model, w, b, rel=1e-6, abs_=1e-8)


def test_survival_model_is_the_optimum(spark, small_dir):
    training = passenger_jobs.fit_survival_model(spark, small_dir)
    state = training.fitted.state
    cols = passengers.input_columns(state)
    train = training.side("train").where(passengers.complete_rows(state)).toPandas()
    w, b = newton_optimum(train[cols].to_numpy(float), train["Survived"].to_numpy(float))
    assert_close(training.fitted.model, w, b, rel=1e-6, abs_=1e-8)


def test_saved_model_scores_the_same(spark, small_dir, tmp_path):
    fitted = loan_jobs.fit_loan_model(spark, small_dir).fitted
    fitted.save(str(tmp_path / "m"))
    again = loans.LoanRiskModel.load(spark, str(tmp_path / "m"))
    assert again.model == fitted.model
    requests = loan_jobs._requests(spark, small_dir)
    a = {r.request_id: r.p_default for r in loans.score_loan_requests(requests, fitted).collect()}
    b = {r.request_id: r.p_default for r in loans.score_loan_requests(requests, again).collect()}
    assert a == b


def test_request_scored_alone_equals_in_batch(spark, small_dir):
    fitted = passenger_jobs.fit_survival_model(spark, small_dir).fitted
    requests = passenger_jobs._requests(spark, small_dir)
    batch = {r.request_id: r.probability
             for r in passengers.score_survival_requests(requests, fitted).collect()}
    some_id = sorted(batch)[len(batch) // 2]
    alone = passengers.score_survival_requests(
        requests.where(F.col("request_id") == some_id), fitted).collect()
    assert alone[0].probability == batch[some_id]


def test_holdout_reports_exact_counts(spark, small_dir):
    row = passenger_jobs.survival_holdout_accuracy(spark, small_dir).first()
    labelled = (spark.read.parquet(f"{small_dir}/passengers.parquet")
                .where("Survived IS NOT NULL").count())
    assert row.n_train + row.n_test + row.n_skipped <= labelled
    assert 0.0 <= row.accuracy <= 1.0


def test_coefficient_table_round_trips(spark):
    model = LogisticModel(("a", "b"), (0.5, -1.25), 2.0)
    assert LogisticModel.from_rows(model.to_frame(spark).collect()) == model


def test_confusion_counts_agree_with_accuracy(spark, small_dir):
    acc = loan_jobs.loan_holdout_accuracy(spark, small_dir).first()
    conf = loan_jobs.loan_holdout_confusion(spark, small_dir).first()
    assert conf.n_test == acc.n_test
    assert (conf.true_positives + conf.false_positives + conf.true_negatives
            + conf.false_negatives) == conf.n_test
    assert conf.true_positives + conf.false_positives == acc.positives_predicted
    assert (conf.true_positives + conf.true_negatives) / conf.n_test == pytest.approx(acc.accuracy)


def test_outcomes_of_a_fold_never_change_its_own_scores(spark, small_dir):
    applicants = read_table(spark, small_dir, "applicants")
    first = {r.Id: r for r in loan_jobs.score_out_of_fold(spark, applicants, folds=2).collect()}
    fold = (F.conv(F.substring(F.md5(F.concat(F.lit("42:"), "Id")), 1, 8), 16, 10).cast("bigint") % 2)
    swapped = applicants.withColumn("Risk_Flag", F.when(fold == 1, 1 - F.col("Risk_Flag")).otherwise(F.col("Risk_Flag")))
    second = {r.Id: r for r in loan_jobs.score_out_of_fold(spark, swapped, folds=2).collect()}
    assert len(first) == len(second) == applicants.count()
    changed = {0: 0, 1: 0}
    for key, row in first.items():
        changed[row.fold] += abs(row.p_default - second[key].p_default) > 1e-6
    assert changed[1] == 0 and changed[0] > 0


def test_rows_may_fill_any_number_of_blocks(spark, monkeypatch):
    rows = [(float(i), float((i * 7) % 11), float(i % 3 == 0)) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, y double").coalesce(1)
    whole = fit_logistic(df, ["a", "b"], "y")
    monkeypatch.setattr(logistic, "BLOCK_ROWS", 7)
    parts = fit_logistic(df, ["a", "b"], "y")
    assert parts.coefficients == pytest.approx(whole.coefficients, rel=1e-9)
    assert parts.means == pytest.approx((24.5, sum(r[1] for r in rows) / 50))
