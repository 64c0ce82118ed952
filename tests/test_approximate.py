"""Approximate aggregates stay within their stated error bounds."""

import numpy as np

from tabsmith.jobs import loans as loan_jobs
from tabsmith.jobs import passengers as passenger_jobs


def test_distinct_cities_within_five_percent(spark, mid_dir):
    approx = {r.STATE: r.approx_cities
              for r in loan_jobs.approx_distinct_cities_per_state(spark, mid_dir).collect()}
    pdf = spark.read.parquet(f"{mid_dir}/applicants.parquet").toPandas()
    truth = pdf[pdf.STATE.notna()].groupby("STATE").CITY.nunique().to_dict()
    assert set(approx) == set(truth)
    for state, n in truth.items():
        assert abs(approx[state] - n) <= max(0.05 * n, 1), state


def _rank_ok(values, v, q, tol):
    values = np.sort(values)
    lo = np.searchsorted(values, v, "left") + 1
    hi = np.searchsorted(values, v, "right")
    target = q * len(values)
    return v in set(values) and (lo - max(tol * len(values), 1) <= target <= hi + max(tol * len(values), 1))


def test_income_quartiles_within_rank_bound(spark, mid_dir):
    pdf = spark.read.parquet(f"{mid_dir}/applicants.parquet").toPandas()
    for r in loan_jobs.approx_income_quantiles(spark, mid_dir).collect():
        values = pdf[pdf.Risk_Flag == r.Risk_Flag].Income.to_numpy()
        assert r.applicants == len(values)
        assert _rank_ok(values, r.income, r.q, 0.001)


def test_age_medians_within_rank_bound(spark, mid_dir):
    pdf = spark.read.parquet(f"{mid_dir}/passengers.parquet").toPandas()
    for r in passenger_jobs.approx_age_median_by_group(spark, mid_dir).collect():
        ages = pdf[(pdf.Sex == r.Sex) & (pdf.Pclass == r.Pclass)].Age.dropna().to_numpy()
        assert r.n_known == len(ages)
        assert _rank_ok(ages, r.approx_median, 0.5, 0.01)
