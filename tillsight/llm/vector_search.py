"""Nearest neighbours by inner product through a forest of hash prefixes.

Every tree gives each vector a long bit string. Within a block of vectors, each
tree is a sorted array of these strings. A query finds its longest matching
prefix in every tree, then all trees step up together, one bit at a time, until
the ranges of equal prefixes hold enough candidates; these are scored exactly.

How many are enough is measured when the forest is fitted: clustered vectors
need few, vectors without structure need a large part of the block. Blocks hold
rows by a hash of their id, so equal vectors, however many, spread evenly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillsight.session import ship_package
from tillsight.sources.tables import read_table

TREES, BITS = 8, 24
#: Vectors that the forest is fitted on, at most; all vectors are indexed.
SAMPLE_ROWS = 4096
#: Share of the true neighbours that the fit must find within the sample.
RECALL = 0.96
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 8192, 2048
NEIGHBOURS = 20


@dataclass(frozen=True)
class Forest:
    """Hash functions of all trees, and the candidates to gather per vector of a block, counted over all trees."""

    directions: np.ndarray
    thresholds: np.ndarray
    effort: float = 1.0

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as integers, one row per tree; the first bit is the highest."""
        bits = (vectors @ self.directions > self.thresholds).reshape(len(vectors), TREES, BITS)
        return (bits @ (1 << np.arange(BITS - 1, -1, -1))).T.astype(np.int64)

    def candidates(self, queries: np.ndarray, rows: np.ndarray, effort: float | None = None) -> np.ndarray:
        """Which rows each query opens, as a matrix of flags."""
        wanted = (effort or self.effort) * len(rows)
        asked, stored = self.strings(queries), self.strings(rows)
        order = np.argsort(stored, axis=1, kind="stable")
        low, high = (np.empty((BITS + 1, TREES, len(queries)), np.int32) for _ in range(2))
        for tree in range(TREES):
            array = stored[tree][order[tree]]
            for depth in range(BITS + 1):
                first = asked[tree] >> (BITS - depth) << (BITS - depth)
                low[depth, tree] = np.searchsorted(array, first)
                high[depth, tree] = np.searchsorted(array, first + (1 << (BITS - depth)))
        enough = (high - low).sum(axis=1) >= min(wanted, TREES * len(rows))
        depth = BITS - np.argmax(enough[::-1], axis=0)
        opened = np.zeros((len(queries), len(rows)), bool)
        every = np.arange(len(queries))
        for tree in range(TREES):
            place = np.empty(len(rows), np.int32)
            place[order[tree]] = np.arange(len(rows))
            opened |= (place >= low[depth, tree, every][:, None]) & (place < high[depth, tree, every][:, None])
        return opened


def fit_forest(sample: np.ndarray, neighbours: int = NEIGHBOURS, seed: int = 0) -> Forest:
    """Random directions cut at the sample's medians, and the least effort that finds enough true neighbours in the sample."""
    random = np.random.default_rng(seed)
    directions = random.normal(size=(sample.shape[1], TREES * BITS))
    forest = Forest(directions, np.median(sample @ directions, axis=0))
    queries = sample[:256]
    scores = queries @ sample.T
    scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, : min(neighbours, len(sample) - 1)]
    effort = 0.05
    while effort < TREES:
        if np.take_along_axis(forest.candidates(queries, sample, effort), nearest, 1).mean() >= RECALL:
            break
        effort *= 1.25
    return Forest(forest.directions, forest.thresholds, min(effort, TREES))


def _best(forest: Forest, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple]:
    """The k best of the rows that each query opens in a block, ties to smaller ids. No other row is scored."""
    for query_id, query, opened in zip(query_ids, queries, forest.candidates(queries, rows)):
        own = np.flatnonzero(opened & (ids != query_id))
        # Summed row by row, so that equal vectors get equal scores.
        scores = np.einsum("ij,j->i", rows[own], query)
        if len(own) > k:
            near = scores >= np.partition(scores, -k)[-k]
            own, scores = own[near], scores[near]
        order = np.lexsort((ids[own], -scores))[:k]
        yield from zip([query_id] * len(order), ids[own][order], scores[order])


def _distinct(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; a row that is repeated counts once."""
    ids = table.column("vec_id").to_numpy()
    vectors = np.asarray(table.column("embedding").combine_chunks().flatten(), np.float64).reshape(table.num_rows, -1)
    if len(np.unique(ids)) < len(ids):
        first = np.unique(np.column_stack([ids.view(np.float64), vectors]).view(np.int64), axis=0, return_index=True)[1]
        ids, vectors = ids[first], vectors[first]
    return ids, vectors


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows marked as queries, against all other rows.

    ``vectors`` holds ``vec_id`` and ``embedding``. Vectors that are null, zero
    or not finite take no part, nor do those of another length than most of the
    sample. Rows with a query's own id are no neighbours of it. Rows repeated with
    equal id and vector count once, as queries and as neighbours.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
    n, n_queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    schema = "query_id long, vec_id long, score double"
    if n < 2 or not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) < int(min(1.0, SAMPLE_ROWS / n) * 1_000_000)
    sample = [row[0] for row in vectors.filter(share).select("embedding").limit(2 * SAMPLE_ROWS).collect()]
    width = int(pd.Series([len(vector) for vector in sample or vectors.select("embedding").first()]).mode()[0])
    vectors = vectors.filter(F.size("embedding") == width)
    forest = fit_forest(np.array([vector for vector in sample if len(vector) == width], np.float64), k)

    row_blocks, query_blocks = -(-n // ROWS_PER_BLOCK), -(-n_queries // QUERIES_PER_BLOCK)
    own = lambda blocks, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    rows = vectors.withColumn("rows", own(row_blocks, 2)).withColumn("queries", every(query_blocks))
    queries = vectors.filter(is_query).withColumn("queries", own(query_blocks, 3)).withColumn("rows", every(row_blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _best(forest, *_distinct(left), *_distinct(right), k) \
            if left.num_rows and right.num_rows else ()
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    found = queries.groupBy("rows", "queries").cogroup(rows.groupBy("rows", "queries")).applyInArrow(search, schema)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
