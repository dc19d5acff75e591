"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import write_result, write_table


def _smallest(links: DataFrame, by: str, of: str) -> DataFrame:
    """Each node's smallest neighbour.

    The key is hashed so that the next join deals out both of its sides anew, which lets Spark split a node with very many links.
    """
    return links.groupBy(by).agg(F.min(of).alias("least")).select(F.xxhash64(by).alias("key"), "least")


def _with_smallest(links: DataFrame, by: str, of: str) -> DataFrame:
    return links.join(_smallest(links, by, of), F.xxhash64(by) == F.col("key")).drop("key")


def _state(links: DataFrame) -> tuple:
    low: Column = F.xxhash64("high", "low") % 1_000_003
    return tuple(links.agg(F.count("*"), F.sum(low)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``); the component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Each
    component ends as a star. The number of rounds grows with the logarithm of
    the longest chain. Links to oneself and links with a null are ignored.
    """
    return write_result(links.sparkSession, lambda: _stars(links), "components")


def _stars(links: DataFrame) -> DataFrame:
    links = write_table(
        links.filter("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        outward = (
            _with_smallest(both, "high", "low").filter("low > high")
            .select(F.col("low").alias("high"), F.least("least", F.col("high")).alias("low")).distinct()
        )
        inward = _with_smallest(outward, "high", "low").select(
            F.explode(F.array(F.struct(F.col("high"), F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
        links = write_table(inward.select("link.*").filter("high != low").distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
