"""Connected components of a graph held as an edge table.

Alternates two steps until nothing changes: every node links its larger neighbours to its smallest
one, then links all its smaller neighbours to the smallest of them. The graph ends as stars around
each component's smallest node. Each step is an aggregation and a join, its result is written to
shared storage, and only a count and a checksum reach the driver. Smallest neighbours are written
out before they are joined, so that the links of a node with very many can be spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolpath.functions.joins import join_dimension
from toolpath.llm.common import stage


def component_roots(edges: DataFrame) -> DataFrame:
    """For ``edges`` (a, b): one row (a, b) per node that is not its component's smallest, b being that one."""

    def linked(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = stage(linked(edges), "edges")
    before = mark(current)
    while before[0]:
        both = current.union(current.select("b", "a"))
        smallest = stage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "smallest-neighbours")
        large = join_dimension(both.where("b > a"), smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smallest = stage(large.groupBy("a").agg(F.min("b").alias("low")), "smallest-neighbours")
        small = join_dimension(large, smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = stage(linked(small.union(smallest)), "edges")
        after = mark(current)
        if after == before:
            break
        before = after
    return current
