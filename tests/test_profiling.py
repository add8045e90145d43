import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tsforge.operators.profile import box_stats, category_shares, histogram, long_measures
from tsforge.plans import profiling as p


@pytest.mark.parametrize("job,sql", [
    (p.incident_quality_report, p.INCIDENT_QUALITY_SQL),
    (p.incident_road_backfill, p.ROAD_BACKFILL_SQL),
    (p.incident_measure_summary, p.MEASURE_SUMMARY_SQL),
    (p.delay_magnitude_shares, p.MAGNITUDE_SHARES_SQL),
    (p.incident_box_stats, p.BOX_STATS_SQL),
    (p.incident_box_stats_by_magnitude, p.BOX_STATS_BY_MAGNITUDE_SQL),
    (p.iqr_outlier_filter, p.IQR_FILTER_SQL),
    (p.exact_quantiles_by_city, p.EXACT_QUANTILES_SQL),
])
def test_profiles_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_approx_quantiles_within_rank_error(spark, odd):
    got = {(r.city_id, r.measure): r for r in p.approx_quantiles_by_city(spark, odd).collect()}
    con = duck(odd)
    for m in p.QUEUE_MEASURES:
        vals = con.execute(f"SELECT city_id, list(v ORDER BY v) FROM (SELECT city_id, "
                           f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END v FROM (SELECT DISTINCT * FROM incidents)) "
                           f"WHERE v IS NOT NULL GROUP BY 1").fetchall()
        for city, xs in vals:
            r = got[(city, m)]
            n = len(xs)
            assert r.n == n
            for prob, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
                ranks = [i + 1 for i, x in enumerate(xs) if x == q]
                assert ranks, q
                assert min(abs(rk - prob * n) for rk in ranks) <= 0.01 * n + 1


def test_box_stats_hand_case(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0), (2, None)], "g long, value double")
    out = {r.g: r for r in box_stats(df, ["g"]).collect()}
    r = out[1]
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 4.75)
    assert (r.lower_fence, r.upper_fence) == (-2.75, 9.25)
    assert (r.lower_whisker, r.upper_whisker, r.n_outliers) == (1.0, 4.75, 1)
    assert out[2].n == 0 and out[2].q1 is None


def test_histogram_hand_case(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(11)] + [(2, 3.0)], "g long, value double")
    rows = histogram(df, ["g"]).orderBy("g", "bin").collect()
    assert [r.n for r in rows if r.g == 1] == [1] * 9 + [2]
    const = [r for r in rows if r.g == 2]
    assert const[0].bin_lo == 2.5 and const[-1].bin_hi == 3.5 and sum(r.n for r in const) == 1


def test_shares_hand_case(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (1, "y"), (1, "z"), (2, None)], "k long, lab string")
    rows = {(r.k, r.label): r.pct for r in category_shares(df, ["k"], "lab", ["x", "y", "w"]).collect()}
    assert rows[(1, "x")] == 66.67 and rows[(1, "y")] == 33.33 and rows[(1, "w")] == 0.0
    assert rows[(2, "x")] == 0.0


def test_long_measures_nan_is_null(spark):
    df = spark.createDataFrame([(1, float("nan"), 2.0)], "k long, a double, b double")
    vals = {r.measure: r.value for r in long_measures(df, ["k"], ["a", "b"]).collect()}
    assert vals == {"a": None, "b": 2.0}


def test_exact_quantiles_of_a_group_spread_over_tasks(spark):
    import numpy as np
    from tsforge.operators.profile import exact_quantiles
    rng = np.random.default_rng(5)
    hot = np.round(rng.normal(size=6000), 2)  # many repeats; one group holds most rows
    rows = [(1, float(v)) for v in hot] + [(2, 3.0), (2, 1.0), (3, None)]
    df = spark.createDataFrame(rows, "g long, value double")
    out = {r.g: r for r in exact_quantiles(df, ["g"]).collect()}
    for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        assert abs(getattr(out[1], name) - np.percentile(hot, p * 100)) < 1e-12
    assert out[1].n == 6000 and (out[2].q25, out[2].q50) == (1.5, 2.0) and 3 not in out


def test_only_values_near_the_quantiles_are_ranked(spark):
    import numpy as np
    from tsforge.operators.profile import QUARTILES, exact_quantiles, ranked_near
    rng = np.random.default_rng(8)
    groups = {n: rng.normal(size=n) for n in (*range(1, 14), 40, 333, 20000)}
    rows = [(n, float(v)) for n, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g long, value double").repartition(6)
    for r in exact_quantiles(df, ["g"]).collect():
        assert r.n == r.g
        np.testing.assert_allclose((r.q25, r.q50, r.q75), np.quantile(groups[r.g], QUARTILES), atol=1e-12)
    ranked = ranked_near(df.where("g = 20000"), ["g"], QUARTILES).collect()
    in_order = np.sort(groups[20000])
    assert 0 < len(ranked) < 1000
    assert all(in_order[r.before] == r.value and r.n == 20000 for r in ranked)
