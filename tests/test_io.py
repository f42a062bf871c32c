import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from basketlens.plans import jobs
from basketlens.schema import LINES
from basketlens.sources.results import ResultStore


def test_result_store_prunes_and_falls_back(spark, tmp_dir):
    store = ResultStore(spark, tmp_dir)
    cust = spark.createDataFrame(
        [(1, 1, 1, 1.0, 1.0, 0, "UK", "Champions", 0, 0.1, 0.2, 0.3),
         (2, 9, 1, 2.0, 2.0, 0, "UK", "Hibernating", 1, 0.1, 0.2, None)],
        "customer_id long, recency long, frequency long, monetary double, aov double, purchase_span long, "
        "country string, segment string, cluster int, pca1 double, pca2 double, pca3 double")
    written = {r.table_name: r.row_count for r in store.write({"customer_sample": cust}).collect()}
    assert written == {"customer_sample": 2}
    assert store.customers("Hibernating").count() == 1   # falls back to the sample
    store.write({"customers": cust})
    plan = store.customers("Champions")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "segment" in plan
    assert [r.customer_id for r in store.customers("Champions").collect()] == [1]


def test_drilldown_from_saved_results(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows = jobs.segment_drilldown(spark, root, "At-Risk").collect()
    assert rows and all(r.segment == "At-Risk" for r in rows)
    assert [r.customer_id for r in rows] == sorted(r.customer_id for r in rows)[:500]
    assert jobs.segment_drilldown(spark, root, "no such segment").count() == 0
    written = {r.table_name: r.row_count for r in jobs.write_result_tables(spark, root).collect()}
    assert written["k_analysis"] == 7 and written["explained_variance"] == 3 and written["audit"] == 1


def test_failed_run_leaves_earlier_results(spark, tmp_dir):
    store = ResultStore(spark, tmp_dir)
    store.write({"best_k": spark.createDataFrame([(3,)], "k int")})
    broken = spark.range(1).select(F.raise_error(F.lit("stopped")).cast("int").alias("k"))
    with pytest.raises(Exception, match="stopped"):
        store.write({"best_k": spark.createDataFrame([(4,)], "k int"), "explained_variance": broken})
    assert [r["k"] for r in ResultStore(spark, tmp_dir).read("best_k").collect()] == [3]
    store.write({"best_k": spark.createDataFrame([(5,)], "k int")})
    assert [r["k"] for r in store.read("best_k").collect()] == [5]
