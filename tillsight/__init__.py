"""tillsight: customer analytics on retail invoice lines, built on Spark.

The library turns raw invoice-line exports into clean lines, per-customer
recency/frequency/spend features, distribution reports, k-means segments over
features and learned embeddings, segment business reports and anomaly
rankings. Every operator takes and returns Spark DataFrames; the heavy work
runs as Spark jobs (aggregations, joins, windows, Arrow-batched tasks).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
