"""Products: returns traced to their sale, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillsight.functions.columns import strip_ws
from tillsight.operators.cleaning import apply_cleaning_rules
from tillsight.session import write_table


def match_returns(typed: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest purchase of that product at or before the return.

    Sales and returns are laid out in one order per customer and product, and
    each return takes the last sale before it, so no pairs are formed.
    """
    lines = typed.withColumn("product", strip_ws(F.col("stock_code")))
    sale = F.struct(F.col("line_no").alias("sale_line_no"), F.col("invoice_ts").alias("sale_ts"))
    sales = apply_cleaning_rules(lines).filter(F.col("product").isNotNull()).select(
        "customer_id", "product", "invoice_ts", "line_no", F.lit(False).alias("returned"), sale.alias("sale"))
    returns = lines.filter(
        F.col("invoice_no").startswith("C") & (F.col("quantity") < 0) & (F.col("price") > 0)
        & F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()
    ).dropDuplicates(["line_no"]).select(
        "customer_id", "product", "invoice_ts", "line_no", F.lit(True).alias("returned"),
        (-F.col("quantity")).alias("units"), (-F.col("quantity") * F.col("price")).alias("value"))
    order = (Window.partitionBy("customer_id", "product").orderBy("invoice_ts", "returned", "line_no")
                   .rowsBetween(Window.unboundedPreceding, 0))
    both = sales.unionByName(returns, allowMissingColumns=True)
    matched = both.withColumn("sale", F.last("sale", ignorenulls=True).over(order)).filter("returned")
    days = F.timestamp_diff("MICROSECOND", F.col("sale.sale_ts"), F.col("invoice_ts")) / F.lit(86400e6)
    return matched.select("line_no", "customer_id", "product", F.col("invoice_ts").alias("return_ts"), "units", "value",
                          "sale.sale_line_no", "sale.sale_ts", days.alias("days_to_return"))


def product_affinity(clean: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Pairs of products that share at least ``min_baskets`` baskets, with support, confidence and lift.

    A product in fewer baskets cannot be part of such a pair and is left out
    before baskets are paired with themselves.
    """
    basket = ["customer_id", "invoice_no"]
    held = clean.select(*basket, strip_ws(F.col("stock_code")).alias("product")).filter("product IS NOT NULL")
    held = write_table(held.distinct(), "basket_products")
    n_baskets = held.select(*basket).distinct().agg(F.count(F.lit(1))).scalar()
    counts = held.groupBy("product").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_baskets)
    frequent = held.join(counts.select("product"), "product", "left_semi")
    a, b = frequent.alias("a"), frequent.alias("b")
    same = F.col("a.customer_id").eqNullSafe(F.col("b.customer_id")) & F.col("a.invoice_no").eqNullSafe(F.col("b.invoice_no"))
    pairs = (a.join(b, same & (F.col("a.product") < F.col("b.product")))
              .groupBy(F.col("a.product").alias("product_a"), F.col("b.product").alias("product_b"))
              .agg(F.count(F.lit(1)).alias("n_both")).filter(F.col("n_both") >= min_baskets))
    sized = (pairs.join(counts.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a")
                  .join(counts.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b"))
    both = F.col("n_both").cast("double")
    return sized.select("product_a", "product_b", "n_a", "n_b", "n_both", (both / n_baskets).alias("support"),
                        (both / F.col("n_a")).alias("a_to_b"), (both / F.col("n_b")).alias("b_to_a"),
                        (both * n_baskets / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
