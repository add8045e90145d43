import datetime as dt

import pytest

from tsforge.sources.sinks import read_csv_table, write_table
from tsforge.sources.tables import INCIDENTS_SCHEMA


def test_csv_keeps_every_text(spark, tmp_path):
    at = dt.datetime(2024, 3, 31, 1, 30, 0, 123456)
    texts = ['a,b', 'say "x"', '"', 'back\\slash\\', 'two\nlines', 'old\r\nlines', ' blanks ', 'Évora', "\\", '\\"', None, "\rx", "#x", "x"]
    rows = [(i, 1, "2024-03-31 01:30", t, t, 0.1 + i, None, -9.123456789012345, 1e-7, t, "N1", t, at) for i, t in enumerate(texts)]
    feed = spark.createDataFrame(rows, INCIDENTS_SCHEMA)
    path = write_table(feed, str(tmp_path / "feed"), "csv")
    assert sorted(map(tuple, read_csv_table(spark, path, INCIDENTS_SCHEMA).collect())) == rows


def test_csv_with_another_header_is_refused(spark, tmp_path):
    path = write_table(spark.createDataFrame([(1, "a")], "other long, name string"), str(tmp_path / "t"), "csv")
    with pytest.raises(Exception, match="header|schema"):
        read_csv_table(spark, path, spark.createDataFrame([], "id long, name string").schema).collect()
