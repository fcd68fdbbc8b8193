"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and each part position has its own codebook,
found by rounds of assigning parts to their nearest entries and averaging.
The parts of a block of vectors are kept in metric trees, whose balls know the
sum and number of their points, so a round adds up most parts ball by ball.
Components are whole numbers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloledger.llm.metric_tree import Tree, build_tree, nearest_entries
from veloledger.session import saved

#: Vectors whose parts share a tree.
BLOCK_ROWS = 4096
SCALE = 4096
#: Scaled components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers: the floor of SCALE times each, within LARGEST."""
    return np.clip(np.floor(vectors.astype(float) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _trees(parts: int):
    """A row for each block of vectors: its ids, its labels, and a tree for each part."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                vectors = scaled(block.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(block), -1))
                trees = [build_tree(part).packed() for part in np.split(vectors, parts, axis=1)]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), pa.concat_arrays([block.column(c)]))
                         for c in ("id", "label")]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([trees], pa.list_(pa.binary()))], ["ids", "labels", "trees"])
    return grow


def _sums(codebooks: np.ndarray):
    """Sums of the parts nearest to each entry by component, and their number as component -1."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, width = codebooks.shape
        totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for part, tree in enumerate(trees.as_py()):
                    _, sums, counts = nearest_entries(Tree.unpacked(tree), codebooks[part])
                    totals[part, :, 1:] += sums
                    totals[part, :, 0] += counts
        part, entry, component = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(component - 1),
                                          pa.array(totals[part, entry, component])], ["part", "entry", "component", "total"])
    return add_up


def _codes(codebooks: np.ndarray):
    """The code of each vector, and the squared distance to what the code stands for."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, labels = (batch.column(c).slice(row, 1).flatten() for c in ("ids", "labels"))
                codes, error = np.zeros((len(ids), len(codebooks)), np.uint8), np.zeros(len(ids), np.int64)
                for part, tree in enumerate(batch.column("trees")[row].as_py()):
                    tree = Tree.unpacked(tree)
                    codes[:, part] = found = nearest_entries(tree, codebooks[part])[0]
                    error += ((tree.points - codebooks[part][found]) ** 2).sum(axis=1)
                text = codes.tobytes().hex()
                step = 2 * codes.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array([text[i:i + step] for i in range(0, len(text), step)], pa.string()),
                     pa.array(error)], ["id", "label", "code", "error"])
    return assign


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (id, vector, label), and the codebooks by part, entry and component.

    Codebooks start as the parts of the ``entries`` vectors with the smallest
    ids. The rows returned have id, label, code (two hexadecimal digits a part)
    and error (squared distance of the scaled vector to its entries). Left out are
    vectors that are null or empty, hold a null or non-finite component, or are not as long
    as the one with the smallest id; that length must be a multiple of ``parts``.
    Repeated rows each get their code; an entry without parts stays as it was.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hexadecimal digits a part, so 1 to 256 entries")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.select("id", "vector", "label").where(F.col("vector").isNotNull() & finite & (F.size("vector") > 0))
    length = F.size("vector")
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").select(length).first()
    width = first[0] if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    vectors = vectors.where(length == width)
    seeds = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    codebooks = scaled(np.array([row["vector"] for row in seeds]).reshape(len(seeds), parts, width // parts)).swapaxes(0, 1)
    label = vectors.schema["label"].dataType.simpleString()
    blocks = saved(vectors.mapInArrow(_trees(parts), f"ids array<long>, labels array<{label}>, trees array<binary>"),
                   "vector-trees")
    for _ in range(rounds if seeds else 0):
        sums = blocks.select("trees").mapInArrow(_sums(codebooks), "part long, entry long, component long, total long")
        totals = np.zeros((parts, len(seeds), width // parts + 1), np.int64)
        # As many rows as the codebooks have numbers.
        for part, entry, component, total in sums.groupBy("part", "entry", "component").agg(F.sum("total")).collect():
            totals[part, entry, component + 1] = total
        counts = totals[..., :1]
        codebooks = np.where(counts > 0, totals[..., 1:] // np.maximum(counts, 1), codebooks)
    return blocks.mapInArrow(_codes(codebooks), f"id long, label {label}, code string, error long"), codebooks


def vector_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings in eight parts of sixteen entries.

    Returns vec_id, code, error, label_error (the errors of all vectors with the
    same label, null being one) and codebooks_sha256, the digest of all entries'
    components in order.
    """
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    codes, codebooks = compress_vectors(vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label"))
    codes = saved(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
