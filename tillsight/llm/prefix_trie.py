"""The trie of conversation prefixes: which openings are shared, by whom, and what sharing them saves.

Every prefix of a conversation gets a digest. A count-min sketch over all
digests, of a size bounded in advance, then tells prefixes of one conversation
from others: it never counts too low, so an estimate of one is proof. Such a
tail is described where it lies. Only prefixes that may be shared are shuffled
to be grouped exactly; a sketch that fills up costs shuffle, never results.

Sums over subtrees need no walk over the levels. Each node is credited to its
smallest member; a running total from a conversation's end to its start gives
what it adds to each of its prefixes, and members' totals add up to the
subtree's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.turns import running
from tillsight.session import ship_package, write_table

#: Cells of each of the sketch's two rows: four per prefix, within these bounds (2 MB a row as sent to tasks).
CELLS = (1 << 12, 1 << 24)
_BLOCKS = 16
#: Conversation ids that are joined into one text before they meet in a node's digest.
_IDS = 1024

_NODE = ["a", "b", "depth"]


class PrefixSketch:
    """A count-min sketch whose counters stop at two, which is all that telling one from more needs."""

    def __init__(self, repeated: np.ndarray):
        self.repeated = repeated

    def single(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each digest is proven to occur once."""
        last = len(self.repeated[0]) * 8 - 1
        found = [bits[(value & last) >> 3] >> (7 - (value & 7)) & 1 == 0 for bits, value in zip(self.repeated, (a, b))]
        return found[0] | found[1]

    @classmethod
    def of(cls, digests: DataFrame, count: int) -> PrefixSketch:
        """The sketch of ``count`` rows of ``a, b``: one in each task, put together on the executors."""
        cells = int(np.clip(1 << (4 * count).bit_length(), *CELLS))

        def count_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            once, more = np.zeros((2, cells), bool), np.zeros((2, cells), bool)
            for batch in batches:
                for row, name in enumerate("ab"):
                    cell, times = np.unique(batch[name].to_numpy() & (cells - 1), return_counts=True)
                    more[row, cell] |= once[row, cell] | (times > 1)
                    once[row, cell] = True
            if once.any():
                parts = [np.split(np.packbits(bits), _BLOCKS) for bits in (*once, *more)]
                yield pd.DataFrame({"block": np.tile(np.arange(_BLOCKS), 2), "row": np.repeat([0, 1], _BLOCKS),
                                    "once": [part.tobytes() for bits in parts[:2] for part in bits],
                                    "more": [part.tobytes() for bits in parts[2:] for part in bits]})

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[tuple[int, int], list[np.ndarray]] = {}
            for batch in batches:
                for block, row, once, more in batch.itertuples(index=False):
                    once, more = np.frombuffer(once, np.uint8), np.frombuffer(more, np.uint8)
                    before = sums.setdefault((block, row), [np.zeros_like(once), np.zeros_like(more)])
                    before[1] |= more | (before[0] & once)
                    before[0] |= once
            for (block, row), (_, more) in sums.items():
                yield pd.DataFrame({"block": [block], "row": [row], "more": [more.tobytes()]})

        counted = digests.select("a", "b").mapInPandas(count_cells, "block int, row int, once binary, more binary")
        repeated = np.zeros((2, _BLOCKS, cells // 8 // _BLOCKS), np.uint8)
        for part in counted.repartition(_BLOCKS, "block").mapInPandas(add, "block int, row int, more binary").collect():
            repeated[part["row"], part["block"]] = np.frombuffer(part["more"], np.uint8)
        return cls(repeated.reshape(2, -1))


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, above_a, above_b, chars, ends`` for every conversation and depth from 1.

    ``a, b`` are a 128-bit digest of the first ``depth`` turns and ``above_*`` that of one turn less;
    ``chars`` is the length of the last text, ``ends`` says whether the conversation has no more turns.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    rows = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit(1), *said[::-1]).alias("h2"),
        F.length(said[1]).cast("long").alias("chars"))
    placed = running(rows, "turn", ["h1", "h2"], {"depth": ("sum", F.lit(1))}).withColumnsRenamed({"depth_all": "n_turns"}).withColumns(
        {"own_a": F.xxhash64("depth", "h1", "h2"), "own_b": F.xxhash64("h2", "h1", "depth")})
    chained = running(placed, "depth", [], {"a": ("bit_xor", F.col("own_a")), "b": ("bit_xor", F.col("own_b"))})
    return chained.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("above_a"),
                          F.col("b").bitwiseXOR(F.col("own_b")).alias("above_b"), "chars", (F.col("depth") == F.col("n_turns")).alias("ends"))


def _screen(rows: DataFrame, sketch: PrefixSketch) -> DataFrame:
    """Add whether a prefix is proven to be one conversation's (``single``), and whether the one above it is."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(sketch)
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema) + ", single boolean, above_single boolean"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            above = shared.value.single(batch["above_a"].to_numpy(), batch["above_b"].to_numpy())
            yield batch.assign(single=shared.value.single(batch["a"].to_numpy(), batch["b"].to_numpy()), above_single=above & (batch["depth"] > 1))

    return rows.mapInPandas(run, schema)


def end_digests(members: DataFrame, node: list[str]) -> DataFrame:
    """``node`` columns and ``ends_sha256`` over the ascending, comma-joined ``conv_id`` of each node's rows.

    Ids are joined by ranges first, and a node's ranges then run through the
    hash one by one, so that no node's ids are ever held together.
    """
    ship_package(members.sparkSession)
    ranges = (
        members.groupBy(*node, F.floor(F.col("conv_id") / _IDS).alias("range"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    kinds = {field.name: field.dataType.simpleString() for field in members.schema}
    schema = ", ".join(f"{name} {kinds[name]}" for name in node) + ", ends_sha256 string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, done = None, None, []
        for batch in batches:
            for *key, ids in batch[[*node, "ids"]].itertuples(index=False):
                if key == current:
                    state.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((*current, state.hexdigest()))
                current, state = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*node, "ends_sha256"])
            done = []
        if current is not None:
            yield pd.DataFrame([(*current, state.hexdigest())], columns=[*node, "ends_sha256"])

    return ranges.repartition(*node).sortWithinPartitions(*node, "range").mapInPandas(run, schema)


def _root(conversations: DataFrame, nodes: DataFrame) -> DataFrame:
    """The node all conversations start from, from totals over the others."""
    members = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    below = nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), F.count_if(F.col("n_children") == 0).alias("leaves"),
                      F.coalesce(F.sum("own_saved"), F.lit(0)).alias("saved_tokens"))
    empty = end_digests(conversations.filter("n_turns = 0").withColumn("root", F.lit(0)), ["root"]).select("ends_sha256")
    return (
        members.filter("n_convs > 0").join(below).join(empty, how="left")
        .select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
                F.greatest("leaves", F.lit(1)).alias("n_leaves"), "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``conv_id, turn, role, text``, and one for the root.

    ``conv_id`` is the smallest conversation that starts with the prefix and,
    with ``depth``, names it; ``parent_conv_id`` does so for the prefix one turn
    shorter. ``n_convs`` conversations start with it, ``n_children`` longer
    prefixes continue it, ``n_leaves`` of those at or below it are continued by
    none. ``saved_tokens`` is what encoding shared turns once saves at or below
    it, in code points. ``ends_sha256`` digests the ids that end here.

    ``conversations`` lists further ids in ``conv_id``, for conversations
    without turns. Null roles and texts count as empty; turns are ordered by
    ``turn``, nulls first, equal ones by a hash of what they say; repeated rows
    are turns of their own. Turns without ``conv_id`` belong to no conversation
    and are left out. Without conversations there is no root.
    """
    ship_package(turns.sparkSession)
    rows = write_table(prefixes(turns), "prefixes")
    screened = write_table(_screen(rows, PrefixSketch.of(rows, rows.count())), "screened-prefixes")
    maybe, single = screened.filter("NOT single"), screened.filter("single")
    nobody = F.sha2(F.lit(""), 256)

    # What each possibly shared prefix adds, credited to its smallest member.
    groups = write_table(
        maybe.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends"),
                                  F.first("above_a").alias("above_a"), F.first("above_b").alias("above_b"), F.first("chars").alias("chars"))
        .withColumn("own_saved", (F.col("n_convs") - 1) * F.col("chars")), "shared-prefixes")
    credits = groups.select("conv_id", "depth", "own_saved", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"))
    path = (
        maybe.select("conv_id", *_NODE).join(credits, ["conv_id", "depth"], "left")
        .unionByName(single.filter("ends").select("conv_id", *_NODE, F.lit(0).cast("long").alias("own_saved"), F.lit(1).cast("long").alias("leaf")))
        .fillna(0, ["own_saved", "leaf"])
    )
    onward = running(path, "depth", [], {"saved_tokens": ("sum", F.col("own_saved")), "n_leaves": ("sum", F.col("leaf"))}, backwards=True)
    subtrees = onward.groupBy(*_NODE).agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))

    above = [F.col("above_a").alias("a"), F.col("above_b").alias("b"), (F.col("depth") - 1).alias("depth")]
    children = groups.select(*above).unionByName(single.filter("NOT above_single").select(*above)).groupBy(*_NODE).agg(F.count("*").alias("n_children"))
    shared = (
        groups.join(subtrees, _NODE).join(children, _NODE, "left").join(end_digests(maybe.filter("ends"), _NODE), _NODE, "left")
        .select("conv_id", "depth", "above_a", "above_b", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", nobody).alias("ends_sha256"), "own_saved")
    )

    # A tail's nodes have one member; only the first one's parent may have a smaller one.
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    tails = single.select(
        "conv_id", "depth", "above_a", "above_b", one.alias("n_convs"), F.when(F.col("ends"), zero).otherwise(one).alias("n_children"), one.alias("n_leaves"),
        zero.alias("saved_tokens"), F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nobody).alias("ends_sha256"),
        zero.alias("own_saved"), "above_single")
    counted = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.count("*").alias("n_turns"))
    if conversations is not None:
        listed = conversations.select("conv_id", F.lit(0).cast("long").alias("n_turns")).filter("conv_id IS NOT NULL")
        counted = counted.unionByName(listed).groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"))
    counted = write_table(counted, "conversation-sizes")

    nodes = write_table(shared.withColumn("above_single", F.lit(False)).unionByName(tails), "prefix-nodes")
    root = _root(counted, nodes)
    smallest = counted.agg(F.min("conv_id").alias("root_conv_id"))
    parents = groups.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"))
    columns = root.columns
    first = nodes.filter("depth = 1").join(F.broadcast(smallest)).withColumn("parent_conv_id", F.col("root_conv_id"))
    inner = nodes.filter("depth > 1 AND above_single").withColumn("parent_conv_id", F.col("conv_id"))
    joints = nodes.filter("depth > 1 AND NOT above_single").join(parents, ["above_a", "above_b", "depth"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent", "conv_id"))
    return root.unionByName(first.select(columns)).unionByName(inner.select(columns)).unionByName(joints.select(columns))
