"""Mix sources to target weights by repeating or thinning out their documents.

Every source gets a target number of words. The ratio of target to size is the
source's repetition rate: each document is taken floor(rate) times, plus once
more when a hash of its id falls below the remaining fraction. Decisions need
one small table of sources only, so a source with most of the rows is as easy
as any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillsight.llm.common import read_documents, unit_hash, word_count
from tillsight.session import write_table

#: Weights of the sources in their order by code point, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words of the whole mix per word of input.
MIX_SHARE = 1.5
#: No source is repeated more often than this on average.
MAX_REPEATS = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target words per source: ``source, source_size, target``.

    ``sizes`` holds ``source`` and ``size``. The mix of ``share`` times all
    words is split by weight; a source stops at ``max_repeats`` times its size
    and its excess goes to the others by weight. Filling sources in the order
    of cap per weight, the words left per weight left are highest exactly where
    the remaining sources stay below their caps, so that maximum is the level
    all uncapped sources share. A null source is a source of its own, ordered last.
    """
    if share > max_repeats:
        raise ValueError("the mix asks for more words than the repeats allow")
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    position = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("position") % len(weights) + 1)
    onward = W.orderBy(F.col("cap") / F.col("weight"), "position").rowsBetween(W.currentRow, W.unboundedFollowing)
    words_left = F.lit(share) * F.sum("source_size").over(everything) - F.sum("cap").over(everything) + F.sum("cap").over(onward)
    return (
        by_source.withColumn("position", position)
        .withColumn("weight", weight)
        .withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
        .withColumn("level", words_left / F.sum("weight").over(onward))
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_plan(sizes: DataFrame, seed: int = 0, **rules) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``doc_id, source, size``.

    Rows with equal ids get equal decisions; sources without words get no copies.
    """
    targets = source_targets(sizes, **rules).withColumnRenamed("source", "target_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    extra = unit_hash(F.lit(seed), F.col("doc_id")) < rate - F.floor(rate)
    return (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("target_source")), "left")
        .withColumn("copies", F.floor(rate) + extra.cast("long"))
        .drop("target_source")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of every document, written once because both the targets and the plan read it."""
    return write_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def mix_documents(docs: DataFrame, seed: int = 0, **rules) -> DataFrame:
    """The mix itself: each document as often as its plan says, with ``copy`` counting from 1.

    All other columns are kept; a column named ``copy`` in the input is replaced.
    """
    targets = source_targets(document_sizes(docs), **rules).select(
        F.col("source").alias("_target_source"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_rate"))
    rate = F.col("_rate")
    extra = unit_hash(F.lit(seed), F.col("doc_id")) < rate - F.floor(rate)
    copies = (F.floor(rate) + extra.cast("long")).cast("int")
    return (
        docs.drop("copy").join(targets, F.col("source").eqNullSafe(F.col("_target_source")))
        .withColumn("copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)).otherwise(F.array().cast("array<int>"))))
        .drop("_target_source", "_rate")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    return mix_plan(document_sizes(read_documents(spark, tables_dir))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
