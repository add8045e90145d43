"""Joins rows with a table of their groups, however many rows one group has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with more than this part of all rows are broadcast; there are fewer of them than this number.
PARTS = 200


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Every row with the one row of ``groups`` that has its ``key``; ``size`` there is the number of rows in the group.

    Rows of large groups stay where they are and meet a broadcast of these few
    groups; only the others are dealt over tasks by their key. Both tables are read twice, so they should be stored.
    """
    large = F.broadcast(groups.where(F.col(size) * PARTS > rows.count()))
    return rows.join(large, key).unionByName(rows.join(large.select(key), key, "left_anti").join(groups, key))
