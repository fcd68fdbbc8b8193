"""Divide the nodes of a weighted graph into areas with many links inside and few between them.

The quality of a division is its modularity: the share of links inside areas,
less what chance would give for nodes with as many links. Every area picks a
neighbour whose joining raises it much for the size of the larger of the two;
areas that pick each other become one. Such pairs are disjoint, so each join
brings its full gain however many happen at once. Picks are spread by chance,
so that in each round a good part of all areas finds a partner and the number
of rounds grows with the logarithm of the number of nodes. Nodes then move to
better areas one by one, as long as that helps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veloledger.session import saved

#: Most rounds of moves of single nodes.
MOVE_ROUNDS = 12


def _both_ways(links: DataFrame) -> DataFrame:
    """Each link from both of its ends."""
    return links.select("a", "b", "n").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))


def _between_areas(links: DataFrame, areas: DataFrame) -> DataFrame:
    """Links added up between areas, those inside an area included; ``areas`` has id and area."""
    of_a, of_b = (areas.select(F.col("id").alias(end), F.col("area").alias(f"_{end}")) for end in "ab")
    return (links.join(of_a, "a").join(of_b, "b").groupBy(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
            .agg(F.sum("n").alias("n")))


def modularity(links: DataFrame, areas: DataFrame, total: int) -> float:
    """Quality of a division of the nodes of ``links``, whose n add up to ``total``."""
    ends = _both_ways(_between_areas(links, areas)).groupBy(F.col("a").alias("area")).agg(
        F.sum(F.when(F.col("a") == F.col("b"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("ends"))
    share = F.col("ends") / F.lit(2.0 * total)
    return ends.agg(F.sum(F.col("inside") / F.lit(2.0 * total) - share * share)).first()[0] or 0.0


def _pairs_to_join(links: DataFrame, total: int, turn: int) -> DataFrame:
    """Areas that pick each other: high joins low. No rows if no join helps."""
    around = _both_ways(links)
    ends = around.groupBy("a").agg(F.sum("n").alias("ends"))
    gain = F.col("n") / F.lit(float(total)) - F.col("a_ends") * F.col("b_ends") / F.lit(2.0 * total * total)
    low, high = F.least("a", "b"), F.greatest("a", "b")
    # By gain alone all would pick the few busiest areas, which can answer only one of them.
    luck = F.pmod(F.xxhash64(low, high, F.lit(turn)), F.lit(1024)) / F.lit(1024.0) + F.lit(1.0)
    picked = (around.where("a <> b").join(ends.withColumnRenamed("ends", "a_ends"), "a")
              .join(ends.select(F.col("a").alias("b"), F.col("ends").alias("b_ends")), "b")
              .withColumn("gain", gain).where("gain > 0")
              .withColumn("worth", F.col("gain") / F.greatest("a_ends", "b_ends") * luck)
              # Equal worths are told apart by the pair, so the best pair of all always picks each other.
              .groupBy("a").agg(F.max(F.struct("worth", low.alias("low"), high.alias("high"))).alias("best")))
    return picked.groupBy("best.low", "best.high").count().where("count = 2").select("low", "high")


def _joined(areas: DataFrame, pairs: DataFrame, column: str) -> DataFrame:
    """``areas`` with the area named in ``column`` replaced by the one it joins."""
    into = pairs.select(F.col("high").alias(column), F.col("low").alias("_into"))
    return areas.join(into, column, "left").withColumn(column, F.coalesce("_into", column)).drop("_into")


def _move_nodes(links: DataFrame, areas: DataFrame, total: int, turn: int) -> DataFrame:
    """Areas after about half of the nodes have gone where they fit best; only linked areas come into question."""
    node_ends = _both_ways(links).groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("own"))
    nodes = areas.join(node_ends, "id")
    area_ends = nodes.groupBy("area").agg(F.sum("own").alias("ends"))
    to = (_both_ways(links).join(areas.select(F.col("id").alias("b"), F.col("area").alias("to")), "b")
          .groupBy(F.col("a").alias("id"), "to").agg(F.sum("n").alias("n")))
    stay = F.col("to") == F.col("area")
    # What a node adds to an area that it isn't counted in.
    worth = F.col("n") / F.lit(float(total)) - F.col("own") * (
        F.col("ends") - F.when(stay, F.col("own")).otherwise(0)) / F.lit(2.0 * total * total)
    options = (to.join(nodes, "id").join(area_ends.withColumnRenamed("area", "to"), "to").select("id", "to", "area", worth.alias("worth"))
               .groupBy("id", "area").agg(F.max(F.struct("worth", "to")).alias("best"),
                                          F.max(F.when(stay, F.col("worth"))).alias("now")))
    alone = F.coalesce("now", F.lit(0.0))  # without links into its own area a node loses little by leaving
    moves = (F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0) & (F.col("best.worth") > alone + 1e-12)
    return options.select("id", F.when(moves, F.col("best.to")).otherwise(F.col("area")).alias("area"))


def dense_areas(links: DataFrame) -> DataFrame:
    """Areas (id, area) of the nodes of ``links`` (a, b, n: links between two different nodes, in one row a pair).

    An area is named after its smallest id. Nodes that no chain of links joins never share one.
    """
    links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "n"), "links")
    total = links.agg(F.sum("n")).first()[0] or 0
    areas = saved(_both_ways(links).select(F.col("a").alias("id"), F.col("a").alias("area")).distinct(), "areas")
    between, turn = links, 0
    while not (pairs := saved(_pairs_to_join(between, total, turn), "area-pairs")).isEmpty():
        areas = saved(_joined(areas, pairs, "area"), "areas")
        joined = _joined(_joined(between, pairs, "a"), pairs, "b")
        between = saved(joined.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .agg(F.sum("n").alias("n")), "area-links")
        turn += 1
    quality, idle = modularity(links, areas, total) if total else 0.0, 0
    for turn in range(MOVE_ROUNDS if total else 0):
        moved = saved(_move_nodes(links, areas, total, turn), "areas")
        better = modularity(links, moved, total)
        idle = 0 if better > quality + 1e-6 else idle + 1
        if better > quality:
            areas, quality = moved, better
        if idle == 2:  # both halves of the nodes have had their turn, about
            break
    names = areas.groupBy("area").agg(F.min("id").alias("_name"))
    return areas.join(names, "area").select("id", F.col("_name").alias("area"))
