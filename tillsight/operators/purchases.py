"""What customers buy again, what segments prefer, and lines and products that stand out."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tillsight.functions.columns import strip_ws
from tillsight.operators.ranking import exact_quantiles
from tillsight.session import ship_package

#: A value is unusual beyond the quartiles times their ratio to this power, ...
SPREAD = 1.5
#: ... and at least times this.
LEAST_FACTOR = 2.0


def with_product(clean: DataFrame) -> DataFrame:
    """Lines that name a product, with ``product`` as the stripped stock code."""
    return clean.withColumn("product", strip_ws(F.col("stock_code"))).filter("product <> ''")


def due_reorders(clean: DataFrame, min_days: int = 3) -> DataFrame:
    """Customers and products bought on at least ``min_days`` days, the last of them a usual gap or longer ago.

    Lines are reduced to days first, so a pair holds at most one row a day.
    """
    pair = ["customer_id", "product"]
    today = clean.agg(F.to_date(F.max("invoice_ts"))).scalar()
    days = with_product(clean).select(*pair, F.to_date("invoice_ts").alias("day")).distinct()
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy(*pair).orderBy("day")))
    regular = days.withColumn("gap", gap).groupBy(*pair).agg(
        F.count("*").alias("n_days"), F.max("day").alias("last_day"), F.median("gap").alias("usual_gap")).filter(F.col("n_days") >= min_days)
    since = regular.withColumn("days_since", F.date_diff(today, "last_day"))
    return since.filter(F.col("days_since") >= F.col("usual_gap")).withColumn("overdue", F.col("days_since") / F.col("usual_gap"))


def _bounds(lines: DataFrame, value: str) -> DataFrame:
    """Per product, the usual value and the limits beyond which one is unusual."""
    found = exact_quantiles(lines.withColumn(value, F.col(value).cast("double")), value, [0.25, 0.5, 0.75], ["product"])
    q = {level: F.max(F.when(F.col("q") == level, F.col("value"))) for level in (0.25, 0.5, 0.75)}
    factor = F.greatest(F.pow(q[0.75] / q[0.25], F.lit(SPREAD)), F.lit(LEAST_FACTOR))
    return found.groupBy("product").agg(q[0.5].alias(f"usual_{value}"), (q[0.25] / factor).alias(f"low_{value}"), (q[0.75] * factor).alias(f"high_{value}"))


def unusual_lines(clean: DataFrame) -> DataFrame:
    """Lines whose quantity or price is far from usual for their product; copies of a line count once."""
    lines = with_product(clean).dropDuplicates(["line_no"]).select("line_no", "customer_id", "product", "quantity", "price")

    def odd(value: str) -> Column:
        return (F.col(value) > F.col(f"high_{value}")) | (F.col(value) < F.col(f"low_{value}"))

    judged = lines.join(_bounds(lines, "quantity"), "product").join(_bounds(lines, "price"), "product")
    judged = judged.withColumns({"odd_quantity": odd("quantity"), "odd_price": odd("price")}).filter("odd_quantity OR odd_price")
    return judged.select("line_no", "customer_id", "product", "quantity", "price", "usual_quantity", "usual_price", "odd_quantity", "odd_price")


def explained(value: str, groups: list[str]) -> tuple[dict[str, Column], Column]:
    """Sums per label, and from them the share of a value's variance that labels explain within each group.

    Null where all values are equal.
    """
    sums = {"_n": F.count(value), "_sum": F.sum(value), "_within": F.var_pop(value) * F.count(value), "_low": F.min(value), "_high": F.max(value)}
    of_all = Window.partitionBy(*groups)
    mean = F.sum("_sum").over(of_all) / F.sum("_n").over(of_all)
    between = F.sum(F.col("_n") * F.pow(F.col("_sum") / F.col("_n") - mean, F.lit(2))).over(of_all)
    total = between + F.sum("_within").over(of_all)
    return sums, F.when(F.min("_low").over(of_all) < F.max("_high").over(of_all), between / total)


def segment_future_value(runs: DataFrame, clean: DataFrame) -> DataFrame:
    """What the customers of each segment spend until the next segmentation run, and how much of it the segments explain.

    ``runs`` is ``variant, run_at, customer_id, label``. Lines are summed up
    between run times before they meet the labels.
    """
    labels = runs.select("variant", "run_at", "customer_id", "label").distinct()
    # One value per segmentation run, so a short list.
    times = F.array(*[F.lit(row["run_at"]).cast("timestamp_ntz") for row in labels.select("run_at").distinct().orderBy("run_at").collect()])
    spent = (
        clean.select("customer_id", "line_total", F.size(F.filter(times, lambda t: t <= F.col("invoice_ts"))).alias("after"))
        .groupBy("customer_id", "after").agg(F.sum("line_total").alias("spent"))
    )
    order = Window.partitionBy("variant").orderBy("run_at")
    periods = labels.select("variant", "run_at").distinct().withColumn("next_run", F.lead("run_at").over(order)).filter("next_run IS NOT NULL").select(
        "variant", "run_at", F.array_position(times, F.col("run_at")).alias("since"), F.array_position(times, F.col("next_run")).alias("until"))
    placed = labels.join(periods, ["variant", "run_at"])
    during = (F.col("after") >= F.col("since")) & (F.col("after") < F.col("until"))
    customers = placed.join(spent, "customer_id", "left").groupBy("variant", "run_at", "customer_id", "label").agg(
        F.coalesce(F.sum(F.when(during, F.col("spent"))), F.lit(0.0)).alias("spend"), F.coalesce(F.bool_or(during), F.lit(False)).alias("active"))
    run = ["variant", "run_at"]
    sums, share = explained("spend", run)
    of_run = Window.partitionBy(*run)
    mean = F.sum("_sum").over(of_run) / F.sum("_n").over(of_run)
    return customers.groupBy(*run, "label").agg(*[column.alias(name) for name, column in sums.items()], F.count_if("active").alias("n_active")).select(
        *run, "label", F.col("_n").alias("n_customers"), (F.col("n_active") / F.col("_n")).alias("share_active"), (F.col("_sum") / F.col("_n")).alias("mean_spend"),
        F.try_divide(F.col("_sum") / F.col("_n"), mean).alias("lift"), share.alias("explained"))


def segment_preferences(labels: DataFrame, clean: DataFrame) -> DataFrame:
    """How much more often each segment's customers buy a product than all labelled customers do.

    ``labels`` is ``customer_id, variant, label``.
    """
    buyers = clean.select("customer_id").distinct()
    counted = labels.select("customer_id", "variant", "label").distinct().join(buyers, "customer_id", "left_semi")
    held = with_product(clean).select("customer_id", "product").distinct()
    segments = counted.groupBy("variant", "label").agg(F.count("*").alias("n_segment"))
    segments = segments.withColumn("n_all", F.sum("n_segment").over(Window.partitionBy("variant")))
    bought = counted.join(held, "customer_id").groupBy("variant", "label", "product").agg(F.count("*").alias("n_buyers"))
    everyone = bought.groupBy("variant", "product").agg(F.sum("n_buyers").alias("all_buyers"))
    both = bought.join(everyone, ["variant", "product"]).join(segments, ["variant", "label"])
    # share - share_all times both denominators: whole numbers, so equal differences stay equal.
    ahead = F.col("n_buyers") * F.col("n_all") - F.col("all_buyers") * F.col("n_segment")
    share, share_all = F.col("n_buyers") / F.col("n_segment"), F.col("all_buyers") / F.col("n_all")
    place = F.row_number().over(Window.partitionBy("variant", "label").orderBy(ahead.desc(), "product"))
    return both.select("variant", "label", "product", "n_segment", "n_buyers", share.alias("share"), share_all.alias("share_all"),
                       (share / share_all).alias("lift"), place.alias("rank"))


def habit_profile(labels: DataFrame, clean: DataFrame) -> DataFrame:
    """How far each segment's customers rebuy known products: their mean share of purchases that are not a product's first."""
    purchases = with_product(clean).groupBy("customer_id", "product").agg(F.count_distinct("invoice_ts").alias("n"))
    customers = purchases.groupBy("customer_id").agg(F.count("*").alias("products"), F.sum("n").alias("n"))
    customers = customers.withColumn("habit", (F.col("n") - F.col("products")) / F.col("n"))
    sums, share = explained("habit", ["variant"])
    joined = labels.select("customer_id", "variant", "label").distinct().join(customers, "customer_id")
    return joined.groupBy("variant", "label").agg(*[column.alias(name) for name, column in sums.items()], F.avg("products").alias("mean_products")).select(
        "variant", "label", F.col("_n").alias("n_customers"), "mean_products", (F.col("_sum") / F.col("_n")).alias("mean_habit"), share.alias("explained"))


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text with letters and accents put together (Unicode form NFC), which Spark has no function for."""
    return text.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")


def product_catalog(clean: DataFrame) -> DataFrame:
    """One entry per product, whatever the case of its code: most frequent description, median price, selling period.

    Descriptions are composed once per product and spelling, not per line.
    """
    ship_package(clean.sparkSession)
    lines = with_product(clean).withColumn("product", F.translate("product", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    basics = lines.groupBy("product").agg(F.count("*").alias("n_lines"), F.min("invoice_ts").alias("first_sold"), F.max("invoice_ts").alias("last_sold"))
    prices = lines.groupBy("product", "price").agg(F.count("*").alias("n"))
    usual = exact_quantiles(prices, "price", [0.5], ["product"], "n").select("product", F.col("value").alias("usual_price"))
    spelled = lines.filter("description IS NOT NULL").groupBy("product", "description").agg(F.count("*").alias("n"))
    text = strip_ws(F.regexp_replace(composed("description"), r"\s+", " "))
    texts = spelled.withColumn("text", text).filter("text <> ''").groupBy("product", "text").agg(F.sum("n").alias("n"))
    named = texts.groupBy("product").agg(F.min(F.struct(-F.col("n"), "text"))["text"].alias("description"), F.count("*").alias("n_texts"))
    return basics.join(usual, "product").join(named, "product", "left").select(
        "product", "description", F.coalesce("n_texts", F.lit(0)).alias("n_texts"), "n_lines", "usual_price", "first_sold", "last_sold")
