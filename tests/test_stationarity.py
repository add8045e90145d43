import math

import numpy as np
import pytest

from tests.compare import assert_same
from tsforge.operators.stationarity import mackinnon_crit, mackinnon_pvalue, max_lag_for
from tsforge.plans import stationarity as st
from tsforge.plans.hourly import city_train_series


def brute_force_adf(y: np.ndarray):
    """Direct least-squares fits of every candidate lag, as a check of the Gram route."""
    n = len(y)
    L = max_lag_for(n)
    dy = np.diff(y)

    def design(p, start):
        rows = range(start, n)  # t indexes y
        X = np.array([[1.0, y[t - 1], *[dy[t - 1 - j] for j in range(1, p + 1)]] for t in rows])
        return X, np.array([dy[t - 1] for t in rows])

    best = None
    m = n - 1 - L
    for p in range(L + 1):
        X, r = design(p, L + 1)
        beta, *_ = np.linalg.lstsq(X, r, rcond=None)
        rss = float(((r - X @ beta) ** 2).sum())
        aic = m * math.log(rss / m) + 2 * (p + 2)
        if best is None or aic < best[0]:
            best = (aic, p)
    p = best[1]
    X, r = design(p, p + 1)
    beta, *_ = np.linalg.lstsq(X, r, rcond=None)
    rss = float(((r - X @ beta) ** 2).sum())
    nobs = n - 1 - p
    cov = rss / (nobs - p - 2) * np.linalg.inv(X.T @ X)
    return beta[1] / math.sqrt(cov[1, 1]), p, nobs


@pytest.fixture(scope="module")
def train_counts(spark, sf0001):
    pdf = city_train_series(spark, sf0001).select("city_id", "pos", "n_incidents").toPandas()
    return {c: g.sort_values("pos")["n_incidents"].to_numpy(dtype=float) for c, g in pdf.groupby("city_id")}


def test_adf_matches_direct_fits(spark, sf0001, train_counts):
    got = {r.city_id: r for r in st.adf_hourly_counts(spark, sf0001).collect()}
    assert set(got) == set(train_counts)
    for city in sorted(train_counts)[:6]:
        y = train_counts[city]
        tau, p, nobs = brute_force_adf(y)
        r = got[city]
        assert r.adf_lag == p and r.adf_nobs == nobs and r.n == len(y)
        assert math.isclose(r.adf_stat, tau, rel_tol=1e-6)
        assert math.isclose(r.adf_pvalue, mackinnon_pvalue(tau), rel_tol=1e-9)
        assert r.stationary == (r.adf_pvalue <= 0.05)


def test_log_adf_matches_direct_fits(spark, sf0001, train_counts):
    got = {r.city_id: r for r in st.adf_log_hourly_counts(spark, sf0001).collect()}
    city = sorted(train_counts)[0]
    tau, p, _ = brute_force_adf(np.log2(train_counts[city] + 1))
    assert got[city].adf_lag == p and math.isclose(got[city].adf_stat, tau, rel_tol=1e-6)


def test_constant_and_short_series_give_nulls(spark):
    from tsforge.operators.stationarity import adf_test
    rows = [(1, p, 3.0, 40) for p in range(40)] + [(2, p, float(p % 3), 3) for p in range(3)]
    df = spark.createDataFrame(rows, "k long, pos long, v double, n long")
    out = {r.k: r for r in adf_test(df, ["k"], "v").collect()}
    assert out[1].adf_stat is None and out[2].adf_stat is None and out[1].n == 40


def test_pvalue_surface_is_consistent():
    c1, c5, c10 = mackinnon_crit(10 ** 9)
    assert abs(mackinnon_pvalue(c1) - 0.01) < 2e-3
    assert abs(mackinnon_pvalue(c5) - 0.05) < 2e-3
    assert abs(mackinnon_pvalue(c10) - 0.10) < 2e-3
    assert mackinnon_pvalue(-30) == 0.0 and mackinnon_pvalue(5) == 1.0


def test_histogram_and_halves_match_sql(spark, sf0001):
    assert_same(st.hourly_measure_histogram(spark, sf0001), st.HISTOGRAM_SQL, sf0001)
    assert_same(st.split_half_stats(spark, sf0001), st.SPLIT_HALF_SQL, sf0001)


def test_report_joins_both_tests(spark, sf0001):
    rep = {r.city_id: r for r in st.hourly_stationarity_report(spark, sf0001).collect()}
    plain = {r.city_id: r for r in st.adf_hourly_counts(spark, sf0001).collect()}
    for c, r in plain.items():
        assert rep[c].adf_stat == r.adf_stat and rep[c].log_adf_stat is not None
