"""Distributed ranks, running totals and exact quantiles.

A window without ``partitionBy`` sends every row to one task. These helpers
cut the ordering into fixed ranges instead: rows are numbered inside each
range, and each range adds the totals of all earlier ones, which come from a
small aggregate. The ranges follow from the values alone, so they need no look
at the data and stay the same when a task is retried. A hot value cannot
overload a task: values are collapsed to (value, count) before they are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillsight.session import shuffle_partitions

RANGES_PER_DOUBLING = 1024
#: Rows that one task sorts at a time, some 100 MB of them.
TASK_ROWS = 500_000


def in_bounded_tasks(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` so that more rows make more tasks, not larger ones.

    The session's number of shuffle partitions is fixed, so a task that sorts
    would need memory in proportion to the table. Tables of a few tasks are
    left as they are.
    """
    tasks = math.ceil(n_rows / TASK_ROWS)
    return df.repartition(max(tasks, shuffle_partitions(df.sparkSession)), *keys) if tasks > 8 else df


def value_range(c: Column) -> Column:
    """A number that rises with the value and splits every doubling of it into 1,024 ranges.

    Equal values share a range. Zero has one of its own, infinity and NaN the highest.
    """
    x = c.cast("double")
    size = F.floor(F.least(F.log2(F.abs(x)), F.lit(1100.0)) * RANGES_PER_DOUBLING) + 2048 * RANGES_PER_DOUBLING
    return F.when(x > 0, size).when(x < 0, -size).otherwise(0)


def add_earlier_ranges(df: DataFrame, groups: list[str], ranges: list[str], measures: dict[str, str],
                       n_rows: int = 0) -> DataFrame:
    """Add to each row, under the given names, the sums of columns over all earlier ranges of its group.

    Nested ranges are added up one level at a time, so no window holds more
    rows than one level has ranges. ``n_rows``, if known, bounds the rows of a task.
    """
    rows, df = df, in_bounded_tasks(df, n_rows, *groups, *ranges)
    totals = {out: F.lit(0) for out in measures.values()}
    for depth in range(len(ranges), 0, -1):
        outer, level = groups + ranges[:depth - 1], ranges[depth - 1]
        before = Window.partitionBy(*outer).orderBy(level).rowsBetween(Window.unboundedPreceding, -1)
        sums = rows.groupBy(*outer, level).agg(*[F.sum(c).alias(out) for c, out in measures.items()])
        earlier = sums.select(*outer, level, *[F.coalesce(F.sum(out).over(before), F.lit(0)).alias(f"{out}{depth}")
                                               for out in measures.values()])
        df = df.join(earlier, [*outer, level])
        totals = {out: total + F.col(f"{out}{depth}") for out, total in totals.items()}
    return df.withColumns(totals)


def positions(df: DataFrame, order_cols: list, ranges: list[Column], group_cols: list[str] | None = None,
              sum_col: str | None = None, position_col: str = "position", running_col: str = "running_sum",
              n_rows: int = 0) -> DataFrame:
    """Number rows 1..n in ``order_cols`` order within each group, without one task per group.

    ``ranges``, compared in turn like ``order_cols``, never fall along that
    order. They are never null and split a group into parts that one task can
    sort. ``order_cols`` should make the order unique; ties get arbitrary
    but distinct positions. With ``sum_col`` a running sum in the same order is
    added as ``running_col``. ``n_rows``, if known, bounds the rows of a task.
    """
    groups = list(group_cols or [])
    names = [f"_range{i}" for i in range(len(ranges))]
    cut = df.withColumns(dict(zip(names, ranges)) | {"_one": F.lit(1).cast("bigint")})
    measures = {"_one": "_rows_before"} | ({sum_col: "_sum_before"} if sum_col else {})
    out = add_earlier_ranges(cut, groups, names, measures, n_rows)
    w = Window.partitionBy(*groups, *names).orderBy(*order_cols)
    out = out.withColumn(position_col, (F.col("_rows_before") + F.row_number().over(w)).cast("bigint"))
    if sum_col:
        within = F.sum(sum_col).over(w.rowsBetween(Window.unboundedPreceding, 0))
        out = out.withColumn(running_col, F.col("_sum_before") + within)
    return out.select(*df.columns, position_col, *([running_col] if sum_col else []))


def value_positions(df: DataFrame, value_col: str, group_cols: list[str] | None = None,
                    weight_col: str | None = None) -> DataFrame:
    """Collapse a column to (group, value, count) with the zero-based start position of
    each value in ascending order and the group size ``n``.

    Null values are left out. ``weight_col`` says how many rows each row stands
    for. The result has one row per distinct value, so a value held by a third
    of all rows is still one row.
    """
    groups = list(group_cols or [])
    rows = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*groups, value_col).agg(rows.alias("c"))
    cut = counts.withColumn("_range", value_range(F.col(value_col)))
    by_range = cut.groupBy(*groups, "_range").agg(F.sum("c").alias("_c"))
    order = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_range.select(*groups, "_range", F.coalesce(F.sum("_c").over(order), F.lit(0)).alias("_before"),
                              F.sum("_c").over(Window.partitionBy(*groups)).alias("n"))
    w = Window.partitionBy(*groups, "_range").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum("c").over(w), F.lit(0))
    return cut.join(earlier, [*groups, "_range"]).select(*groups, value_col, "c", start.alias("start"), "n")


def tie_average_percent_ranks(df: DataFrame, key: str, columns: dict[str, tuple[str, bool]],
                              group_cols: list[str] | None = None) -> DataFrame:
    """Percentile ranks with ties sharing the mean of the 1-based positions they occupy.

    ``columns`` maps an output name to (input column, ascending). A rank lies
    in (0, 1]; descending ranks are ``(n + 1 - ascending position) / n``.
    All requested columns are ranked in one pass over a long (key, metric,
    value) form. Values must be non-null and compare exactly, so they are
    ranked as doubles. With ``group_cols``, ranks compare rows of one group.
    """
    names, groups = list(columns), list(group_cols or [])
    long = df.select(key, *groups, F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(src).cast("double").alias("value"))
        for name, (src, _) in columns.items()
    ])))
    ranks = value_positions(long, "value", [*groups, "metric"])
    asc_pos = F.col("start") + (F.col("c") + 1) / 2.0
    ascending = F.create_map(*[x for name, (_, asc) in columns.items() for x in (F.lit(name), F.lit(asc))])
    pct = F.when(ascending[F.col("metric")], asc_pos / F.col("n")).otherwise((F.col("n") + 1 - asc_pos) / F.col("n"))
    ranked = ranks.select(*groups, "metric", "value", pct.alias("pct"))
    joined = long.join(ranked, on=[*groups, "metric", "value"])
    return joined.groupBy(*groups, key).pivot("metric", names).agg(F.first("pct"))


def exact_quantiles(df: DataFrame, value_col: str, qs: list[float], group_cols: list[str] | None = None,
                    weight_col: str | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation at zero-based position q·(n−1).

    Works on (value, count) positions, so no task ever holds all values of a
    group. Each distinct value emits only the order statistics it covers
    (at most two per q), then one tiny aggregate interpolates.
    ``weight_col`` says how many rows each row stands for.
    Returns (group..., q, value).
    """
    groups = list(group_cols or [])
    pos = value_positions(df, value_col, groups, weight_col)
    wanted = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.lit(i).alias("qi")) for i, q in enumerate(qs)])
    with_q = pos.select(*groups, value_col, "c", "start", "n", F.inline(wanted))
    exact_pos = F.col("q") * (F.col("n") - 1)
    lo = F.floor(exact_pos)
    hi = F.least(lo + 1, F.col("n") - 1)
    covers = lambda p: (p >= F.col("start")) & (p < F.col("start") + F.col("c"))
    hits = with_q.select(
        *groups, "q", "qi", exact_pos.alias("p"),
        F.when(covers(lo), F.col(value_col)).alias("v_lo"),
        F.when(covers(hi), F.col(value_col)).alias("v_hi"),
    ).filter(F.col("v_lo").isNotNull() | F.col("v_hi").isNotNull())
    agg = hits.groupBy(*groups, "q", "qi").agg(
        F.max("v_lo").alias("v_lo"), F.max("v_hi").alias("v_hi"), F.first("p").alias("p"))
    frac = F.col("p") - F.floor(F.col("p"))
    value = F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))
    value = F.when(frac == 0, F.col("v_lo")).otherwise(value)
    return agg.select(*groups, "q", value.cast("double").alias("value"))


def quantiles_by_name(df: DataFrame, columns: dict[str, str], q: float, weight_col: str | None = None) -> Column:
    """Exact q-quantiles of several columns from one pass, as one struct-valued scalar subquery.

    ``columns`` maps a field name to an input column; read a value as
    ``result[name]``.
    """
    long = df.select(*([weight_col] if weight_col else []), F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(c).cast("double").alias("value")) for name, c in columns.items()
    ])))
    qs = exact_quantiles(long, "value", [q], ["metric"], weight_col)
    row = qs.agg(*[F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name) for name in columns])
    return row.select(F.struct(*[F.col(n) for n in columns])).scalar()


def quantile_by_group(df: DataFrame, value_col: str, q: float, group_col: str) -> Column:
    """One exact quantile per group as a map-valued scalar subquery; read a row's own as ``result[group]``.

    For groups that are few and known, such as features or variants.
    """
    per_group = exact_quantiles(df, value_col, [q], [group_col])
    return per_group.agg(F.map_from_entries(F.collect_list(F.struct(group_col, "value")))).scalar()
