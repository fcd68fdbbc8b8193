"""Group embeddings that point in nearly the same direction.

A forest of random-projection trees is fitted on a sample. Every inner node
projects vectors on a random direction and splits at the sample's median;
vectors near the split go to both sides. All vectors are then sent down all
trees, leaves are compared in full by matrix products, and links found in
several leaves count once: in the first leaf that both vectors share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloledger.llm.groups import components, in_blocks, stars
from veloledger.session import saved

TREES = 8
#: Share of a node's vectors, on each side of the split, that go to both sides.
SPILL = 0.1
#: Vectors that the trees are fitted on, at most. All vectors are put into leaves.
SAMPLE_ROWS = 20_000
#: Vectors of a leaf, about; the trees stop at SAMPLE_LEAF sampled vectors.
LEAF_ROWS, SAMPLE_LEAF = 1_000, 50
#: Vectors that one comparison of two blocks holds, about.
BLOCK_ROWS = 4_000

Tree = list[tuple[np.ndarray, float, float]]


def fit_tree(sample: np.ndarray, leaf: int, random: np.random.Generator) -> dict[int, tuple[np.ndarray, float, float]]:
    """Splits by node number (root 1, children 2n and 2n + 1): direction, and bounds of the zone that spills."""
    splits, open_nodes = {}, [(1, sample)]
    while open_nodes:
        node, vectors = open_nodes.pop()
        if len(vectors) <= leaf:
            continue
        direction = random.standard_normal(sample.shape[1])
        projected = vectors @ direction
        low, high = np.quantile(projected, (0.5 - SPILL, 0.5 + SPILL))
        left, right = projected <= high, projected >= low
        if left.all() or right.all():
            continue
        splits[node] = direction, float(low), float(high)
        open_nodes += (2 * node, vectors[left]), (2 * node + 1, vectors[right])
    return splits


def leaves_of(vectors: np.ndarray, splits: dict[int, tuple[np.ndarray, float, float]]) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves of a tree with the positions of the vectors that reach them."""
    todo = [(1, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if node not in splits:
            yield node, rows
        elif len(rows):
            direction, low, high = splits[node]
            projected = vectors[rows] @ direction
            todo += (2 * node, rows[projected <= high]), (2 * node + 1, rows[projected >= low])


def _units(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy().reshape(len(column), -1).astype(float)
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _plant(trees: list[dict]):
    """Leaves of each vector, numbered over all trees."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            units, rows, leaves = _units(batch.column("vector")), [], []
            for t, splits in enumerate(trees):
                for node, reached in leaves_of(units, splits):
                    rows.append(reached)
                    leaves.append(np.full(len(reached), node * len(trees) + t))
            rows, leaves = np.concatenate(rows), np.concatenate(leaves)
            order = np.lexsort((leaves, rows))
            ends = np.searchsorted(rows[order], np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaves[order]))],
                [*batch.schema.names, "leaves"])
    return place


def _compare(least: float):
    """Links of each vector within a pair of blocks of a leaf, without those that an earlier leaf has."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        units = _units(table.column("vector").combine_chunks())
        linked = units @ units.T >= least
        np.fill_diagonal(linked, False)
        if table.column("first")[0].as_py() != table.column("second")[0].as_py():
            linked &= block[:, None] != block
        a, b = stars(linked, ids)
        lists = table.column("leaves").combine_chunks()
        owner, leaves = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
        some = linked.any(axis=1)
        earlier = (leaves < table.column("leaf")[0].as_py()) & some[owner]
        found, column = np.unique(leaves[earlier], return_inverse=True)
        for at in range(0, len(found), 1024):
            part = (column >= at) & (column < at + 1024)
            shared = np.zeros((len(ids), min(1024, len(found) - at)), np.float32)
            shared[owner[earlier][part], column[part] - at] = 1
            linked &= shared @ shared.T == 0
        links = linked @ copies.astype(float)
        rows = np.flatnonzero(links)
        return pa.table({"a": pa.array(np.concatenate([ids[rows], a])), "b": pa.array(np.concatenate([ids[rows], b])),
                         "n": pa.array(np.concatenate([links[rows], np.zeros(len(a))]).astype(np.int64))})
    return compare


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Links between vectors (id, vector) with a cosine of ``least`` or more, in double precision.

    Returns id, n_links (other rows linked directly) and component_id (smallest
    id of the group). Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing; vectors of different lengths aren't
    compared. Equal vectors become one class before any comparison.
    """
    rows = vectors.select("id", F.col("vector").cast("array<double>").alias("vector"))
    usable = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = saved(rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + F.lit(0.0)))), "vectors")
    classes = saved(rows.where("vector is not null and id is not null").groupBy("vector")
                    .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    links = None
    for (width,) in classes.select(F.size("vector")).distinct().collect():
        own = classes.where(F.size("vector") == width)
        sample = own.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
        sample = np.array([r["vector"] for r in sample])
        sample /= np.linalg.norm(sample, axis=1)[:, None]
        leaf = max(SAMPLE_LEAF, LEAF_ROWS * len(sample) // own.count())
        trees = [fit_tree(sample, leaf, np.random.default_rng(t)) for t in range(TREES)]
        placed = own.mapInArrow(_plant(trees), "vector array<double>, id long, copies long, leaves array<long>")
        members = saved(placed, "leaves").withColumn("leaf", F.explode("leaves"))
        found = (in_blocks(members, "leaf", "id", F.lit(1), BLOCK_ROWS).groupBy("leaf", "first", "second")
                 .applyInArrow(_compare(least), "a long, b long, n long"))
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    links = saved(links, "vector-links")
    linked = components(links.where("a <> b"))
    least_id = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    counts = links.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    grouped = (classes.join(linked.join(least_id, "component").drop("component"), "id", "left").join(counts, "id", "left")
               .select("vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    return (rows.join(grouped, "vector", "left").where("id is not null")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .unionByName(rows.where("id is null").select("id", F.lit(0).cast("long").alias("n_links"),
                                                         F.col("id").alias("component_id"))))


def near_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all embeddings: vec_id, n_links, component_id and kept (one vector of each group)."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    found = near_vectors(vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
