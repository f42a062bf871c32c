"""basketlens: customer segmentation and revenue reporting over retail invoice lines, on Spark.

The library turns a table of invoice lines into clean lines with an audit trail,
per-customer recency / frequency / monetary (RFM) values, rule-based segments,
k-means clusters, PCA projections and revenue reports. Every step is a plain
``DataFrame -> DataFrame`` function that runs distributed; only model-sized
values (thresholds, centres, 3x3 matrices) ever reach the Spark driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
