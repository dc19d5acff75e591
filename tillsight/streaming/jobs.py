"""Streaming jobs: clean lines, daily line counts and the customer feature table.

Sources are folders of export files read with ``readStream`` (one or more
files per trigger, oldest first), so lines arrive in load order. Late lines
are never dropped: aggregations keep state without a watermark, keyed by day
or by (customer, invoice), both bounded by the data's own key counts. Each
job stops once the files present have been read (``availableNow``) and
restarts from its checkpoint without skipping or repeating a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillsight.operators.cleaning import clean_lines
from tillsight.operators.features import FEATURE_COLUMNS, features_from_rollup, line_amount, rollup_baskets
from tillsight.sources.tables import INVOICE_LINE_COLUMNS
from tillsight.streaming.snapshots import read_latest, write_version


def _source(spark: SparkSession, source_dir: str, schema, files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
                 .parquet(source_dir).select(*INVOICE_LINE_COLUMNS))


def stream_clean_lines(spark: SparkSession, source_dir: str, schema, sink_dir: str, checkpoint: str,
                       files_per_trigger: int = 1) -> DataFrame:
    """Append each arriving batch's clean lines to a Parquet table (exactly once via the file sink log)."""
    clean = clean_lines(_source(spark, source_dir, schema, files_per_trigger))
    q = (clean.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append").trigger(availableNow=True).start(sink_dir))
    q.awaitTermination()
    return spark.read.parquet(sink_dir)


def _merge_days(table_dir: str):
    def merge(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        current = read_latest(spark, table_dir)
        merged = updated if current is None else current.join(updated.select("day"), "day", "left_anti").unionByName(updated)
        write_version(merged, table_dir, batch_id)
    return merge


def stream_daily_line_counts(spark: SparkSession, source_dir: str, schema, table_dir: str, checkpoint: str,
                             files_per_trigger: int = 1) -> DataFrame:
    """Lines per invoice day, revising past days as late lines arrive; the result fills empty days with 0."""
    clean = clean_lines(_source(spark, source_dir, schema, files_per_trigger))
    counts = clean.groupBy(F.to_date("invoice_ts").alias("day")).agg(F.count(F.lit(1)).alias("n_lines"))
    q = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
               .foreachBatch(_merge_days(table_dir)).trigger(availableNow=True).start())
    q.awaitTermination()
    return filled_days(read_latest(spark, table_dir))


def filled_days(day_counts: DataFrame) -> DataFrame:
    """Day counts with a row for every day between the first and the last, empty days 0."""
    span = day_counts.agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    spine = span.select(F.explode(F.sequence("d0", "d1")).alias("day"))
    return (spine.join(day_counts, "day", "left")
                 .select("day", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")))


def _features_from_baskets(feature_dir: str):
    def run(all_baskets: DataFrame, batch_id: int) -> None:
        features = features_from_rollup(rollup_baskets(all_baskets)).select("customer_id", *FEATURE_COLUMNS)
        write_version(features, feature_dir, batch_id)
    return run


def stream_customer_features(spark: SparkSession, source_dir: str, schema, table_dir: str, checkpoint: str,
                             files_per_trigger: int = 1) -> DataFrame:
    """Keep the customer feature table equal to the batch result over all lines read so far.

    Basket aggregates are additive, so the stream keeps them as state per
    (customer, invoice). Each batch sees every basket from the state store
    (complete output) and recomputes the features, whose recency anchor and
    ranks are global, from that basket table, which is far smaller than the
    lines; only the feature table is written per batch.
    """
    clean = clean_lines(_source(spark, source_dir, schema, files_per_trigger))
    baskets = clean.groupBy("customer_id", "invoice_no").agg(
        F.count("stock_code").alias("items"), F.sum(line_amount()).alias("spend"),
        F.sum("quantity").alias("qty"), F.max("invoice_ts").alias("last_ts"))
    q = (baskets.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                .foreachBatch(_features_from_baskets(table_dir + "/features"))
                .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_latest(spark, table_dir + "/features")
