"""Products that a customer is likely to buy next, from what similar customers bought.

Two products are alike as far as the same customers bought both; a customer with few products
says more about them than one who bought nearly everything. A product's score for a customer
is its likeness to all that the customer has bought. Products are numbered by their buyers,
most bought first, which also decides between equal scores.

The likeness of all products is a matrix, cut into blocks of columns of bounded size. Groups
of customers meet each block under a key of its own, so neither the customers nor the
catalogue have to fit in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir, ship_package
from .products import without_services

BLOCK_BYTES = 64 << 20
SLICE = 64  # products
GROUP_CUSTOMERS = 5_000
RANKED = "customer_id long, number int, score double"


def market_of(bought: DataFrame) -> DataFrame:
    """``number`` and ``market`` of every product: those that customers connect, directly or over
    other products, share a market, named by the smallest number in it."""
    shared_dir(bought.sparkSession)
    markets = bought.select("number", F.col("number").alias("market")).distinct()
    total = None
    while True:
        state = markets.agg(F.sum("market")).first()[0]
        if state == total:
            return markets
        total = state
        customers = bought.join(markets, "number").groupBy("customer_id").agg(F.min("market").alias("market"))
        markets = bought.join(customers, "customer_id").groupBy("number").agg(F.min("market").alias("market")).checkpoint()


def _likeness(products: int, width: int):
    """For a group of customers and a block of columns: how alike all products are to those of
    the block by these customers, in slices of rows as raw bytes."""
    def build(key: tuple, customers: pa.Table) -> pa.Table:
        first = key[0].as_py() * width
        alike = np.zeros((products, width))
        for items in customers.column("items"):
            items = items.values.to_numpy()
            own = items[(items >= first) & (items < first + width)] - first
            alike[np.ix_(items, own)] += 1 / len(items)
        parts = [alike[at:at + SLICE].tobytes() for at in range(0, products, SLICE)]
        return pa.table({"block": [key[0].as_py()] * len(parts), "slice": pa.array(range(len(parts)), pa.int64()),
                         "alike": pa.array(parts, pa.binary())})
    return build


def _added(key: tuple, parts: pa.Table) -> pa.Table:
    """The sum of a slice over all groups of customers."""
    total = sum(np.frombuffer(x.as_buffer()) for x in parts.column("alike"))
    return pa.table({"block": [key[0].as_py()], "slice": [key[1].as_py()], "alike": [total.tobytes()]})


def _best(products: int, width: int, n: int, markets: np.ndarray):
    """For a group of customers and a block of products: each customer's ``n`` best in the block."""
    def rank(key: tuple, customers: pa.Table, blocks: pa.Table) -> pa.Table:
        first = key[0].as_py() * width
        matrix = np.concatenate([np.frombuffer(x.as_buffer()) for x in blocks.sort_by("slice").column("alike")]
                                ).reshape(products, width)
        own = np.arange(first, min(first + width, products))
        ids, numbers, scores = [], [], []
        for customer, items in zip(customers.column("customer_id").to_pylist(), customers.column("items")):
            items = items.values.to_numpy()
            # of products that nothing links directly, those of the customer's market come first
            score = matrix[items, :len(own)].sum(axis=0) + 1e-12 * (markets[own] == markets[items[0]])
            held = items[(items >= first) & (items < first + len(own))] - first
            score[held] = -1.0
            few = min(n, len(own))
            least = np.partition(score, -few)[-few]
            near = np.flatnonzero(score >= least)
            chosen = near[np.lexsort((near, -score[near]))][:few]
            chosen = chosen[score[chosen] >= 0]
            ids += [customer] * len(chosen)
            numbers.append(own[chosen])
            scores.append(score[chosen])
        return pa.table({"customer_id": pa.array(ids, pa.int64()), "number": np.concatenate(numbers).astype(np.int32),
                         "score": np.concatenate(scores)})
    return rank


def recommend_products(clean: DataFrame, catalog: DataFrame, n: int = 5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``customer_id``, ``rank`` from 1 and ``stock_code``: the ``n`` products that each customer is
    likeliest to buy next and has not bought; fewer only if no more are left. ``clean`` may hold copies."""
    spark = clean.sparkSession
    ship_package(spark)
    sold = without_services(clean, catalog).select("customer_id", "stock_code").repartition(
        "customer_id", "stock_code").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    order = Window.orderBy(F.desc("buyers"), "stock_code")  # a row for each product
    products = sold.groupBy("stock_code").agg(F.count("*").alias("buyers")).select(
        "stock_code", (F.row_number().over(order) - 1).alias("number")).persist(StorageLevel.MEMORY_AND_DISK)
    count = products.count()
    if not count:
        return spark.createDataFrame([], "customer_id long, rank int, stock_code string")
    bought = sold.join(products, "stock_code").select("customer_id", "number").persist(StorageLevel.MEMORY_AND_DISK)
    markets = np.zeros(count, np.int64)
    for r in market_of(bought).collect():  # a row for each product
        markets[r["number"]] = r["market"]

    baskets = bought.groupBy("customer_id").agg(F.collect_list("number").alias("items")).persist(StorageLevel.MEMORY_AND_DISK)
    width = max(1, min(count, block_bytes // (8 * count)))
    blocks = -(-count // width)
    groups = max(spark.sparkContext.defaultParallelism, -(-baskets.count() // GROUP_CUSTOMERS))

    def each(many: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(many - 1).cast("long")))

    group = F.pmod(F.xxhash64("customer_id"), F.lit(groups))
    asked = baskets.select("*", group.alias("group"), each(blocks).alias("block"))
    builders = 4 * spark.sparkContext.defaultParallelism  # each makes a whole block, so not one for every group
    slices = "block long, slice long, alike binary"
    matrix = (asked.groupBy("block", F.pmod("group", F.lit(builders))).applyInArrow(_likeness(count, width), slices)
              .groupBy("block", "slice").applyInArrow(_added, slices))
    met = matrix.select("*", each(groups).alias("group"))
    ranked = asked.groupBy("block", "group").cogroup(met.groupBy("block", "group")).applyInArrow(
        _best(count, width, n, markets), RANKED)
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "number")
    return (ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .join(products, "number").select("customer_id", "rank", "stock_code"))
