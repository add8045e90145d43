from itertools import groupby

import numpy as np

from tests.compare import assert_same
from tsforge.plans import incident_patterns as ip
from tsforge.plans.hourly import city_hourly_series
from tsforge.plans.profiling import backfill_roads, distinct_incidents


def test_hot_spots_match_sql(spark, odd):
    assert_same(ip.incident_hotspot_map(spark, odd), ip.HOT_SPOTS_SQL, odd, key=["city_id", "cell_row", "cell_col"])


def test_cities_without_contrast_have_no_score(spark):
    cells = [(1, 0, 0, 5), (2, 0, 0, 5), (2, 0, 1, 7), (3, 0, 0, 2), (3, 9, 9, 2), (4, 0, 0, 1), (4, 9, 9, 4)]
    scored = ip.score_hot_spots(spark.createDataFrame(cells, "city_id long, cell_row long, cell_col long, n_incidents long")).collect()
    assert sorted((r.city_id, r.n_incidents, r.z_score) for r in scored if r.z_score) == [(4, 1, -1.0), (4, 4, 1.0)]
    assert len(scored) == len(cells)


def test_episodes_equal_a_plain_loop(spark, odd):
    series = city_hourly_series(spark, odd).toPandas().sort_values(["city_id", "pos"])
    incidents = backfill_roads(distinct_incidents(spark, odd)).select("city_id", "incident_date", "affected_roads").toPandas()
    roads = {}
    for city, text, named in incidents.itertuples(index=False):
        roads.setdefault((city, text[:13]), []).extend({c.strip() for c in (named or "").split(",")} - {""})
    day = series["hour"].str[:10].astype("datetime64[s]").dt.dayofweek
    group = series.groupby(["city_id", day, series["hour"].str[11:]])["n_incidents"]
    q1, q2, q3 = (group.transform(lambda v, p=p: np.quantile(v, p)) for p in (0.25, 0.5, 0.75))
    series = series.assign(usual=q2, high=series["n_incidents"] > q3 + 1.5 * (q3 - q1))
    expected = set()
    for (city, high), run in groupby(series.itertuples(), key=lambda r: (r.city_id, r.high)):
        run = list(run)
        if high:
            named = [c for r in run for c in roads.get((city, r.hour), [])]
            expected.add((city, run[0].hour, run[-1].hour, len(run), sum(r.n_incidents for r in run), sum(r.usual for r in run),
                          max(run, key=lambda r: r.n_incidents).hour, min(named, key=lambda c: (-named.count(c), c), default=None)))
    found = ip.traffic_disruption_episodes(spark, odd)
    assert found.columns == ["city_id", "start_hour", "end_hour", "n_hours", "n_incidents", "usual", "peak_hour", "main_road"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) > 0 and set(rows) == expected
