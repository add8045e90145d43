"""Connected components of a large link table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsforge.llm.group_join import join_groups
from tsforge.session import materialize

#: Links that one task handles at least, so that few links do not leave shuffle files of many tasks in every pass.
LINKS_PER_TASK = 50_000


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    return tuple(row)


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every ``a``, and its number of links."""
    return links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("links"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node of ``links(a, b)`` except the roots themselves.

    ``root`` is the smallest node reachable. Each pass hangs the larger
    neighbours of every node, then the smaller ones, onto its smallest
    neighbour, until the links form stars; the number of passes grows with the
    logarithm of the longest path. The links of a node with very many of them
    stay where they are and its smallest neighbour is brought to them. Links
    with a null end and loops are ignored; no links give no rows.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = materialize(pairs)
    before = _fingerprint(pairs)
    while before[0]:
        tasks = math.ceil(before[0] / LINKS_PER_TASK)
        pairs = pairs.coalesce(tasks)
        both = pairs.union(pairs.select("b", "a"))
        hung = materialize(join_groups(both.where("b > a"), _lowest(both), "a", "links")
                           .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).coalesce(tasks).distinct()).coalesce(tasks)
        lowest = _lowest(hung)
        pairs = materialize(
            join_groups(hung, lowest, "a", "links").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", "low")).coalesce(tasks).distinct())
        after = _fingerprint(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
