"""Groups of linked rows: connected components, and comparing all members of large groups in blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloledger.session import saved


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): id and component, a member all of its group share.

    In each round every node joins the neighbour that comes first in a fixed
    shuffled order, itself included, and the joined nodes become one. Links
    shrink by a constant factor a round whatever their shape, and a star is
    done after two.
    """
    order = lambda c: F.xxhash64(c)
    links = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    steps = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = (both.groupBy(F.col("a").alias("id")).agg(F.min(order(F.col("b"))).alias("_least"),
                                                           F.min_by("b", order(F.col("b"))).alias("_first"))
                  .select("id", F.when(F.col("_least") < order(F.col("id")), F.col("_first"))
                          .otherwise(F.col("id")).alias("into")))
        joined = saved(joined, "joined")
        steps.append(joined)
        a, b = (joined.select(F.col("id").alias(c), F.col("into").alias(f"_{c}")) for c in "ab")
        links = saved(links.join(a, "a").join(b, "b").where("_a <> _b")
                      .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[0].select("id", F.col("into").alias("component"))
    for step in steps[1:]:
        found = (found.join(step.withColumnRenamed("id", "component"), "component", "left")
                 .select("id", F.coalesce("into", "component").alias("component")))
    return saved(found, "components")


def in_blocks(members: DataFrame, group: str, key: str, weight: Column, most: int) -> DataFrame:
    """Deal the members of each group into blocks, and repeat them for each pair of blocks.

    Adds first, second (the pair's blocks, first <= second) and block (the
    member's own). Every two members of a group meet in one pair. A pair weighs
    about ``most`` at the most, however large the group is.
    """
    sizes = members.groupBy(group).agg(F.ceil(2 * F.sum(weight) / most).cast("int").alias("_blocks"))
    dealt = members.join(sizes, group).withColumn("block", F.when(F.col("_blocks") <= 2, F.lit(0)).otherwise(
        F.pmod(F.xxhash64(key, F.lit(3)), F.col("_blocks"))).cast("int"))
    other = F.explode(F.when(F.col("_blocks") <= 2, F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return (dealt.withColumn("_other", other).withColumn("first", F.least("block", "_other"))
            .withColumn("second", F.greatest("block", "_other")).drop("_blocks", "_other"))


def stars(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold the groups of a symmetric boolean matrix together, one a member at most."""
    left, a, b = linked.any(axis=1), [], []
    while left.any():
        root = int(left.argmax())
        found = np.zeros(len(ids), bool)
        found[root] = True
        front = found
        while front.any():
            reached = linked[front].any(axis=0)
            front = reached & ~found
            found |= reached
        left &= ~found
        found[root] = False
        b.append(ids[found])
        a.append(np.full(len(b[-1]), ids[root]))
    return (np.concatenate(a), np.concatenate(b)) if a else (ids[:0], ids[:0])
