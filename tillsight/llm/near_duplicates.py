"""Group documents whose word 5-grams overlap by at least 80 %, exactly.

The work follows a token-group matrix. Documents with equal shingle sets become
one node. Nodes that share a rare shingle are compared with one of their kind,
and those that prove similar form groups. For every group the matrix knows all
shingles of its members; a node is compared with members of another group only
if that union covers enough of the node's own shingles to allow a link.

Two sets that overlap by 80 % must share some of their rarest shingles: at most a
fifth of a set can lie outside the other. So only the rarest fifth of each set,
and four more, is joined, and two sets must meet there four times. Which shingles are rare is read from counters over all
documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillsight.llm.common import read_documents, sum_vectors, vector_blocks
from tillsight.llm.components import connected_components
from tillsight.llm.hashing import Sieve, hash_words, mix, windows
from tillsight.session import ship_package, write_buckets, write_result, write_table

SHINGLE = 5
#: Two sets link when they share this percentage of their union.
PERCENT = 80
#: Two different sets that link share at least this many shingles, as 4 of 5 is the smallest such share.
SHARED = 4
#: Nodes that a node meets, about, for a set of shingles they share.
STARS = 4
#: Counters for the frequency of shingles; their number is fixed, so frequent ones stand out from the mean at any size.
_COUNTERS = 1 << 18


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles; a text of fewer words is one shingle as a whole."""
    words = hash_words(texts)
    for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
        own = words.hashes[begin:end]
        yield np.unique(windows(own, SHINGLE) if len(own) >= SHINGLE else windows(own, len(own)) ^ np.uint64(len(own)) if len(own) else own)


def node_id(shingles: np.ndarray) -> int:
    """One number for a set, equal for equal sets only (but for chance in 2**64)."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _scan(docs: DataFrame, columns: str, emit: Callable[[Iterator[tuple[object, np.ndarray]]], Iterator[tuple]]) -> DataFrame:
    """Rows that ``emit`` makes of one task's ``(doc_id, shingles)`` stream."""
    ship_package(docs.sparkSession)
    schema = T.StructType.fromDDL(columns.format(id=docs.schema["doc_id"].dataType.simpleString()))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets() -> Iterator[tuple[object, np.ndarray]]:
            for batch in batches:
                for begin in range(0, batch.num_rows, 64):
                    part = batch.slice(begin, 64)
                    yield from zip(part.column(0).to_pylist(), shingle_sets(part.column(1).to_pylist()))

        for made in emit(sets()):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(made, arrow)], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _summaries(sets: Iterator[tuple[object, np.ndarray]]) -> Iterator[tuple]:
    """Id, size and node of each document, then the task's shingle counters in blocks."""
    counters, rows = np.zeros(_COUNTERS, np.uint32), []
    for doc_id, shingles in sets:
        np.add.at(counters, shingles & np.uint64(_COUNTERS - 1), 1)
        rows.append((doc_id, len(shingles), node_id(shingles) if len(shingles) else None))
        if len(rows) == 4096:
            yield *zip(*rows), [None] * len(rows), [None] * len(rows)
            rows = []
    if rows:
        yield *zip(*rows), [None] * len(rows), [None] * len(rows)
        blocks = vector_blocks(counters)
        none = [None] * len(blocks)
        yield none, none, none, blocks["block"], blocks["counts"]


def _rare_shingles(counters: np.ndarray) -> Callable:
    def emit(sets: Iterator[tuple[object, np.ndarray]]) -> Iterator[tuple]:
        """The rarest shingles of each distinct set, enough to meet those of any similar set.

        If a shingle is among the ``SHARED`` rarest that two sets share, all other rarer ones of either are not shared.
        ``reach`` says what that leaves: the largest size of the other set, times ``PERCENT``, with which a link is still possible.
        """
        seen: set[int] = set()
        for _, shingles in sets:
            if not len(shingles) or (node := node_id(shingles)) in seen:
                continue
            seen.add(node)
            needed = min(len(shingles) - (len(shingles) * PERCENT + 99) // 100 + SHARED, len(shingles))
            order = np.lexsort((shingles, counters[shingles & np.uint64(_COUNTERS - 1)]))[:needed]
            reach = 100 * len(shingles) - (100 + PERCENT) * np.maximum(np.arange(needed) - SHARED + 1, 0)
            yield shingles[order].view(np.int64), np.full(needed, node), np.full(needed, len(shingles)), reach

    return emit


def _whole_sets(sieve: Sieve) -> Callable:
    def emit(sets: Iterator[tuple[object, np.ndarray]]) -> Iterator[tuple]:
        seen: set[int] = set()
        for _, shingles in sets:
            if len(shingles) and (node := node_id(shingles)) not in seen and sieve.passes(np.array([node]).view(np.uint64))[0]:
                seen.add(node)
                yield [node], [shingles.view(np.int64)]

    return emit


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets are similar enough."""
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set")), "b")
        .filter(100 * shared >= PERCENT * union).select("a", "b")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row; the component is the smallest doc_id reachable over links.

    Null, empty and blank texts have no shingles and link with nothing. Rows
    with equal texts are linked, whatever their ids.
    """
    spark = docs.sparkSession
    return write_result(spark, lambda: _components_of_documents(docs), "near-duplicates")


def _components_of_documents(docs: DataFrame) -> DataFrame:
    summaries = write_table(_scan(docs, "doc_id {id}, n_shingles long, node long, block int, counts binary", _summaries), "shingle-summaries")
    nodes = summaries.filter("block IS NULL").select("doc_id", "n_shingles", "node")
    components = write_result(docs.sparkSession, lambda: _components_of_sets(docs, summaries), "near-components")

    member = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    member = write_table(member.select("doc_id", "n_shingles", "component"), "near-members")
    # Hashing the key makes the join deal out both sides anew, so that a large group can be split.
    smallest = member.filter("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id")).select(F.xxhash64("component").alias("of"), "component_id")
    return member.join(smallest, F.xxhash64("component") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _components_of_sets(docs: DataFrame, summaries: DataFrame) -> DataFrame:
    """``node, component`` of the shingle sets that link with others."""
    spark = docs.sparkSession
    counters = sum_vectors(summaries.filter("block IS NOT NULL").select("block", "counts"), _COUNTERS)
    shared = write_result(spark, lambda: _meeting(write_table(_scan(docs, "shingle long, node long, size long, reach long", _rare_shingles(counters)), "rare-shingles")), "shared-shingles")
    sieve = Sieve.of(shared.select("node"))
    sets = write_buckets(_scan(docs, "node long, shingles array<long>", _whole_sets(sieve)).dropDuplicates(["node"]), "shingle-sets", "node")

    links = write_table(_linked(_star_pairs(shared), sets), "near-links")
    groups = connected_components(links)
    return connected_components(links.unionByName(_links_between_groups(shared, sets, groups)))


def _meeting(rare: DataFrame) -> DataFrame:
    """Rows of ``rare`` whose shingle also belongs to another node that could link.

    Most shingles occur once. They are recognised by counting the shingles
    alone, and left out before anything else is shuffled.
    """
    repeated = Sieve.of(rare.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1").select("shingle"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(repeated.passes(batch.column(0).to_numpy().view(np.uint64))))

    rows = write_table(rare.mapInArrow(keep, rare.schema).distinct(), "repeated-shingles")
    totals = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.sum("size").alias("sizes"), F.sum("reach").alias("reaches")).filter("n > 1")
    # Hashing the key makes the join deal out both sides anew, so that a hot shingle can be split.
    met = rows.join(totals.withColumn("key", F.xxhash64("shingle")).drop("shingle"), F.xxhash64("shingle") == F.col("key"))
    # Of two nodes, the totals tell the other's size and reach.
    other = met.withColumn("other_size", F.col("sizes") - F.col("size")).withColumn("other_reach", F.col("reaches") - F.col("reach"))
    met = write_table(other.filter((F.col("n") > 2) | _may_link("size", "reach", "other_size", "other_reach")).select(*rare.columns), "met-shingles")
    often = met.groupBy("node").agg(F.count("*").alias("n")).filter(F.col("n") >= SHARED).select("node")
    return met.join(often, "node")


def _may_link(size: str, reach: str, other_size: str, other_reach: str) -> Column:
    return (F.col(reach) >= F.col(other_size) * PERCENT) & (F.col(other_reach) >= F.col(size) * PERCENT)


def _star_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that link most similar nodes: each node with one of its size for each shingle.

    For half of the shingles that is the node with the fewest rarer ones: an original has none that its altered copies
    lack, so all copies meet it. For the others it depends on a few hashes, so a node meets several others. No shingle yields all pairs.
    """
    kin = shared.withColumn("kind", F.xxhash64("shingle", F.floor(F.log("size") / F.log(F.lit(100 / PERCENT)))))
    turn = F.pmod("shingle", F.lit(STARS))
    rarer = F.when(turn % 2 == 0, 100 * F.col("size") - F.col("reach")).otherwise(0)
    rank = F.struct(rarer, F.xxhash64("node", turn), F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("reach").alias("a_reach"))
    centre = kin.groupBy("kind").agg(F.min(rank).alias("centre"), F.count("*").alias("crowd")).select(
        F.xxhash64("kind").alias("key"), "centre.a", "centre.a_size", "centre.a_reach", "crowd")
    met = kin.join(centre, F.xxhash64("kind") == F.col("key")).filter((F.col("a") != F.col("node")) & _may_link("size", "reach", "a_size", "a_reach"))
    # Two nodes that meet alone do so for every shingle they share; in a crowd each shingle may have another centre.
    pairs = met.groupBy("a", F.col("node").alias("b")).agg(F.count("*").alias("n"), F.max("crowd").alias("crowd"))
    return pairs.filter((F.col("n") >= SHARED) | (F.col("crowd") > 2)).select("a", "b")


def _links_between_groups(shared: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between nodes of different groups, found through the token-group matrix."""
    def with_group(rows: DataFrame) -> DataFrame:
        return rows.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).withColumn("alone", F.col("component").isNull()).drop("component")

    grouped = with_group(shared)
    several = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high").select("shingle")
    grouped = write_table(grouped.join(several, "shingle"), "shingles-of-groups")
    other = grouped.groupBy("shingle", F.col("group").alias("other"), F.col("alone").alias("other_alone")).agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach"))
    queries = grouped.join(other, "shingle").filter((F.col("group") != F.col("other")) & _may_link("size", "reach", "least_size", "most_reach"))
    # Of two single nodes, one asks for the other.
    queries = queries.filter("NOT (alone AND other_alone AND node > other)").groupBy("node", "other", "other_alone").agg(F.count("*").alias("n"))
    queries = write_table(queries.filter(F.col("n") >= SHARED), "group-queries")

    # The matrix: all shingles of every group that is asked for, and how many of them each asking node has.
    # A group of one node needs no bound: its union is that node's set.
    wide = queries.filter("NOT other_alone").select("node", "other")
    asked = wide.select(F.col("other").alias("group")).distinct()
    matrix = with_group(sets).join(asked, "group").select(F.col("group").alias("other"), F.explode("shingles").alias("shingle")).distinct()
    own = wide.join(sets, "node").select("node", "other", F.size("shingles").alias("own_size"), F.explode("shingles").alias("shingle"))
    covered = own.join(matrix, ["other", "shingle"]).groupBy("node", "other").agg(F.count("*").alias("covered"), F.first("own_size").alias("own_size"))
    opened = covered.filter(F.col("covered") * 100 >= F.col("own_size") * PERCENT).select("node", "other")

    members = grouped.select("shingle", F.col("node").alias("b"), F.col("group").alias("other"), F.col("size").alias("b_size"), F.col("reach").alias("b_reach"))
    within = grouped.select("shingle", "node", "size", "reach").join(opened, "node").join(members, ["shingle", "other"]).filter(
        _may_link("size", "reach", "b_size", "b_reach"))
    pairs = within.select("node", "b").unionByName(queries.filter("other_alone").select("node", F.col("other").alias("b")))
    return _linked(pairs.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct(), sets)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, tables_dir))
