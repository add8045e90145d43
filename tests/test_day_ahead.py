import datetime as dt

import numpy as np
import pytest

from tsforge.plans import day_ahead as da

START = dt.datetime(2024, 1, 1, 5)


def hours_of(city, counts):
    return [(city, i, f"{START + dt.timedelta(hours=i):%Y-%m-%d %H}", int(c)) for i, c in enumerate(counts)]


def made_up_counts():
    rng = np.random.default_rng(4)
    busy = 5 + 4 * np.sin(np.arange(24 * 50 + 7) * np.pi / 12)
    return {1: rng.poisson(busy), 2: rng.poisson(busy[:24 * 9] / 3), 3: rng.poisson(2, 100)}


def forecasts(spark, counts):
    series = spark.createDataFrame([r for c, n in counts.items() for r in hours_of(c, n)],
                                   "city_id long, pos long, hour string, n_incidents long")
    return {(r.city_id, r.hour): r for r in da.day_ahead_forecasts(series).collect()}


def test_forecasts_equal_a_plain_fit_and_know_nothing_later(spark):
    counts = made_up_counts()
    found = forecasts(spark, counts)
    assert sum(k[0] == 1 for k in found) == 29 * 24 and not any(k[0] == 3 for k in found)
    # the second city has 9 days from 5 o'clock on: one full day and the coming hours have a week before them
    assert sorted({r.origin for r in found.values() if r.city_id == 2}) == ["2024-01-09 00", "2024-01-10 05"]

    def inputs(n, t):
        def mean(at):
            return np.mean([n[i] for i in at if 0 <= i < len(n)])
        return [1, mean(range(t - 168, t - 168 * 9, -168)), mean(range(t - 24, t - 24 * 8, -24)), mean(range(t - 191, t - 23))]

    at = 24 * 40 - 5  # midnight, 40 days later
    x, y = zip(*((inputs(n, t), n[t]) for n in counts.values() for t in range(168, min(at, len(n)))))
    x, y = np.array(x), np.array(y)
    weights = np.linalg.solve(x.T @ x + 100 * np.eye(4), x.T @ y + 100 * da.START)
    for step in range(24):
        row = found[1, hours_of(1, counts[1])[at + step][2]]
        assert (row.step, row.actual, row.last_week) == (step + 1, counts[1][at + step], counts[1][at + step - 168])
        assert row.predicted == pytest.approx(weights @ inputs(counts[1], at + step), abs=1e-3)

    counts[1] = np.concatenate([counts[1][:at], counts[1][at:] + 50])
    origin = row.origin
    changed = forecasts(spark, counts)
    assert all(changed[k].predicted == r.predicted for k, r in found.items() if r.origin <= origin)
    assert any(changed[k].predicted != r.predicted for k, r in found.items() if r.origin > origin)
