import datetime as dt
import math

import numpy as np
import pytest

from tests.compare import assert_same
from tsforge.plans import climate


@pytest.mark.parametrize("job,sql", [
    (climate.station_warming_trends, climate.WARMING_TRENDS_SQL),
    (climate.global_temperature_series, climate.GLOBAL_SERIES_SQL),
])
def test_climate_jobs_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_trend_of_few_equal_and_missing_years(spark):
    rows = [(1, y, v) for y, v in ((2000, 1.0), (2001, 1.0), (2003, 4.0), (2004, None), (2010, 1.0))]
    rows += [(2, 2000, 5.0), (3, 2000, None), (4, 2000, 2.0), (4, 2001, 2.0)]
    rows += [(5, y, float(y)) for y in range(2000, 2010)]
    found = {r.station_id: r for r in climate.theil_sen_trends(spark.createDataFrame(rows, "station_id long, year int, value double")).collect()}
    slopes = [0, 1, 0, 1.5, 0, -3 / 7]
    assert found[1].n_years == 4 and found[1].last_year == 2010
    assert found[1].per_decade == pytest.approx(10 * np.median(slopes))
    assert found[1].z_score == pytest.approx((1 - 1) / math.sqrt((4 * 3 * 13 - 3 * 2 * 11) / 18))
    assert tuple(found[2])[1:] == (1, 2000, 2000, None, None, None)
    assert tuple(found[3])[1:] == (0, None, None, None, None, None)
    assert tuple(found[4])[1:] == (2, 2000, 2001, 0.0, None, None)
    assert found[5].per_decade == pytest.approx(10) and found[5].significant
    assert found[5].z_score == pytest.approx(44 / math.sqrt(10 * 9 * 25 / 18))


def test_cells_weigh_by_area_not_by_stations(spark):
    stations = spark.createDataFrame([(1, 41.0, 2.0), (2, 42.0, 3.0), (3, 44.0, -20.0), (4, 90.0, 0.0)],
                                     "station_id long, latitude double, longitude double")
    base, now = dt.date(1960, 5, 1), dt.date(2000, 5, 1)
    rows = [(s, base, 10.0) for s in (1, 2, 3)] + [(1, now, 11.0), (2, now, 13.0), (3, now, 15.0), (4, now, 99.0)]
    monthly = spark.createDataFrame(rows, "station_id long, dt date, value double")
    found = {r.dt: r for r in climate.gridded_anomalies(monthly, stations).collect()}
    assert (found[now].n_stations, found[now].n_cells) == (3, 2)
    assert found[now].anomaly == pytest.approx(3.5) and found[base].anomaly == 0
