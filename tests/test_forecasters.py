import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tsforge.plans import forecaster_selection as selection, stored_forecasters as stored
from tsforge.plans.hourly import city_hourly_series


@pytest.fixture(scope="module")
def made_up_series(spark):
    """Hourly counts and queue lengths of three cities, invented for the tests; the last city is too short to learn from."""
    rng = np.random.default_rng(8)
    rows = []
    for city, n in ((1, 700), (2, 510), (3, 90)):
        hours = np.arange(n)
        counts = rng.poisson(6 + city * 3 + 4 * np.sin(hours * np.pi / 12))
        lengths = 300 * counts + rng.normal(900, 80, n)
        rows += [(city, f"h{h:04}", int(h), int(c), float(m), "test" if h >= n - 50 else "train") for h, c, m in zip(hours, counts, lengths)]
    return spark.createDataFrame(rows, "city_id long, hour string, pos long, n_incidents long, length_in_meters double, role string").cache()


def by_city(series):
    rows = series.orderBy("city_id", "pos").toPandas()
    return {c: (g[["n_incidents", "length_in_meters"]].to_numpy(float), int((g.role == "train").sum())) for c, g in rows.groupby("city_id")}


def direct_fit(samples):
    x, y = np.array([s[0] for s in samples]), np.array([s[1] for s in samples])
    return np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]


def scale(values, low, span):
    return (values - low) / span


def test_selection_equals_direct_fits(spark, made_up_series, tmp_path):
    data = {c: (v[:n], n) for c, (v, n) in by_city(made_up_series).items()}
    errors = {name: [] for name in [*selection.CANDIDATES, "last_value"]}
    scored = 0
    for fold in range(3):
        cut = {c: n - (3 - fold) * (n // 4) for c, (_, n) in data.items()}
        ranges = {c: (v[:cut[c]].min(0), np.ptp(v[:cut[c]], axis=0)) for c, (v, _) in data.items()}
        tests = [(c, t) for c, (_, n) in data.items() for t in range(max(80, cut[c]), cut[c] + n // 4)]
        scored += len(tests)
        for name, (steps, count) in selection.CANDIDATES.items():
            def sample(c, t):
                z = scale(data[c][0], *ranges[c])
                return z[t - steps:t, :count].ravel(), z[t, 0]
            weights = direct_fit([sample(c, t) for c in data for t in range(80, cut[c])])
            found = [ranges[c][0][0] + ranges[c][1][0] * max(0, weights[0] + sample(c, t)[0] @ weights[1:]) - data[c][0][t, 0] for c, t in tests]
            errors[name].append(np.sqrt(np.mean(np.square(found))))
        errors["last_value"].append(np.sqrt(np.mean([(data[c][0][t - 1, 0] - data[c][0][t, 0]) ** 2 for c, t in tests])))
    got = selection.select_forecaster(made_up_series, str(tmp_path / "run")).collect()
    want = sorted((np.mean(e), name) for name, e in errors.items())
    assert [(r.candidate, r.rank_no, r.n_scored) for r in sorted(got, key=lambda r: r.rank_no)] == [
        (name, i, scored) for i, (_, name) in enumerate(want, 1)]
    assert sorted(r.cv_rmse for r in got) == pytest.approx([e for e, _ in want], rel=1e-7)
    tests = spark.read.parquet(str(tmp_path / "run" / "forecasts"))
    assert [tests.where(F.col("city_id") == c).count() for c in (1, 2)] == [50, 50]
    assert spark.read.parquet(str(tmp_path / "run" / "errors")).where("city_id is null").count() == 1


@pytest.mark.parametrize("shared", [True, False])
def test_models_and_forecasts_equal_direct_fits(made_up_series, shared):
    from tsforge.operators.forecasters import fit_forecasters, forecast_rows
    steps, values = 30, ["n_incidents", "length_in_meters"]
    models = fit_forecasters(made_up_series.where("role = 'train'"), ["city_id"], values, steps, shared).cache()
    got = {r.city_id: r.weights for r in models.collect()}
    data = by_city(made_up_series)
    ranges = {c: (v[:n].min(0), np.ptp(v[:n], axis=0)) for c, (v, n) in data.items()}

    def sample(c, t):
        z = scale(data[c][0], *ranges[c])
        return z[t - steps:t].ravel(), z[t, 0]

    samples = {c: [sample(c, t) for t in range(steps, n)] for c, (_, n) in data.items()}
    forecasts = {(r.city_id, r.pos): r for r in forecast_rows(
        made_up_series, models, ["city_id"], values, steps, F.col("role") == "test", ["hour"]).collect()}
    assert set(forecasts) == {(c, t) for c, (v, n) in data.items() for t in range(n, len(v))}
    for c in (1, 2):
        weights = direct_fit(sum(samples.values(), []) if shared else samples[c])
        assert got[c] == pytest.approx(weights.tolist(), abs=1e-7)
        for t in range(data[c][1], len(data[c][0])):
            want = ranges[c][0][0] + ranges[c][1][0] * max(0, weights[0] + sample(c, t)[0] @ weights[1:])
            assert forecasts[c, t].predicted == pytest.approx(want, abs=1e-5) and forecasts[c, t].actual == data[c][0][t, 0]


def test_stored_model_is_found_by_settings_and_table(spark, sf0001, tmp_path, monkeypatch):
    folder = str(tmp_path)
    for table in ("incidents", "model_specs"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    with pytest.raises(LookupError):
        stored.forecast_with_stored_model(spark, folder, 105)
    with pytest.raises(LookupError):
        stored.train_stored_model(spark, folder, 999)
    first = {(r.city_id, r.hour): r for r in stored.traffic_saved_model_forecast(spark, folder).collect()}
    test_hours = city_hourly_series(spark, folder).where("role = 'test' and pos >= 60")
    assert {(r.city_id, r.hour): r.n_incidents for r in test_hours.collect()} == {k: r.actual for k, r in first.items()}

    def no_training(*args, **kwargs):
        raise AssertionError("trained again")

    monkeypatch.setattr(stored, "fit_forecasters", no_training)
    again = {(r.city_id, r.hour): r for r in stored.traffic_saved_model_forecast(spark, folder).collect()}
    assert again == first
    spark.read.parquet(f"{sf0001}/incidents.parquet").limit(10).write.mode("append").parquet(f"{folder}/incidents.parquet")
    with pytest.raises(LookupError):
        stored.forecast_with_stored_model(spark, folder, 105)


def test_every_city_has_a_model_of_its_own(spark, sf0001):
    rows = stored.per_city_traffic_forecasters(spark, sf0001).toPandas()
    assert len(rows) and np.isfinite(rows.predicted).all()
    assert rows.groupby("city_id").model_id.nunique().eq(1).all() and rows.model_id.nunique() == rows.city_id.nunique()
