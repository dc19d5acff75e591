"""Conversation turns in order, with running totals that split long conversations over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Neighbouring order values that one task handles together.
BLOCK = 256

#: How to put two partial results together, by the name of their aggregate.
_JOINED = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + b, "bit_xor": lambda a, b: F.coalesce(a, F.lit(0)).bitwiseXOR(b)}


def running(rows: DataFrame, order: str, ties: list[str], totals: dict[str, tuple[str, Column]], backwards: bool = False) -> DataFrame:
    """Add aggregates over each conversation's rows up to and including each row, and over all its rows.

    ``order`` names a whole-number column (nulls first), ``ties`` what orders
    equal values. ``totals`` maps a new column to ``("sum" | "bit_xor", value)``;
    ``<name>_all`` holds the same over the whole conversation. ``backwards``
    runs from the last row to the first.

    Rows are aggregated within blocks of ``order`` values; what earlier blocks
    hold comes from one small row per block, so no task sees a whole long
    conversation. Rows without ``conv_id`` count as one conversation.
    """
    def by(name: str) -> Column:
        return F.col(name).desc_nulls_last() if backwards else F.col(name).asc_nulls_first()

    def over(name: str, value: Column) -> Column:
        return getattr(F, totals[name][0])(value)

    # A struct is never null, so rows without a conversation or order value find their block too.
    rows = rows.withColumn("_part", F.struct("conv_id", F.floor(F.col(order) / BLOCK).alias("block")))
    rows = rows.select("*", *[value.cast("long").alias(f"_{name}") for name, (_, value) in totals.items()])
    blocks = rows.groupBy("_part").agg(*[over(name, F.col(f"_{name}")).alias(name) for name in totals])
    conversation = W.partitionBy("_part.conv_id")
    earlier = conversation.orderBy(by("_part.block")).rowsBetween(W.unboundedPreceding, -1)
    before = blocks.select("_part", *[over(name, F.col(name)).over(earlier).alias(f"_{name}_before") for name in totals],
                           *[over(name, F.col(name)).over(conversation).alias(f"{name}_all") for name in totals])
    within = W.partitionBy("_part").orderBy(*map(by, [order, *ties])).rowsBetween(W.unboundedPreceding, W.currentRow)
    inside = rows.select("*", *[over(name, F.col(f"_{name}")).over(within).alias(f"_{name}_within") for name in totals])
    joined = inside.join(before, "_part")
    for name, (kind, _) in totals.items():
        joined = joined.withColumn(name, _JOINED[kind](F.col(f"_{name}_before"), F.col(f"_{name}_within")))
    return joined.drop("_part", *[f"_{name}{end}" for name in totals for end in ("", "_before", "_within")])
