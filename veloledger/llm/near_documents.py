"""Group documents whose sets of word shingles are nearly the same.

Min-max hashing: each permutation of the shingles gives two values of a
signature, its minimum and its maximum, so half as many permutations are
computed. Equal sets become one class first. Signatures are cut into bands, and
classes that share a band are candidates. The full shingle sets of candidates
are then compared in blocks, by matrix products: only true links count, none is
lost among candidates, and no pair of copies becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloledger.llm.groups import components, in_blocks, stars
from veloledger.llm.key_filter import holds, key_filter
from veloledger.llm.words import hashed_words, mix, text_blocks
from veloledger.session import saved

#: Two sets with a similarity of 0.8 share none of the bands once in 200,000 times.
BANDS, BAND_VALUES = 40, 6
#: Shingles that one comparison of two blocks holds, about, and most texts of it.
BLOCK_SHINGLES, BLOCK_TEXTS = 1_000_000, 1500

_random = np.random.default_rng(5)
_FACTORS = _random.integers(1, 2**63, BANDS * BAND_VALUES // 2, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(1, 2**63, BANDS * BAND_VALUES // 2, dtype=np.uint64)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; a shorter text is one run."""
    hashes, counts = hashed_words(texts)
    runs = mix(hashes + np.uint64(words))
    for k in range(1, words):
        runs[:-k or None] = mix(runs[:-k or None] * np.uint64(0xD6E8FEB86659FD93) + hashes[k:])
    found, at = [], 0
    for n in counts.tolist():
        if n >= words:
            found.append(np.unique(runs[at:at + n - words + 1]))
        else:
            one = np.full(min(n, 1), 0x51ED270B + n, np.uint64)
            for word in hashes[at:at + n]:
                one = mix(one * np.uint64(0xD6E8FEB86659FD93) + word)
            found.append(one)
        at += n
    return found


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """BANDS keys for each set, none of them empty, from the minima and maxima of all permutations."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    shingles = np.concatenate(sets)
    values = np.empty((2 * len(_FACTORS), len(sets)), np.uint64)
    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        permuted = shingles * factor + shift
        values[i] = np.minimum.reduceat(permuted, starts)
        values[i + len(_FACTORS)] = np.maximum.reduceat(permuted, starts)
    keys = np.arange(BANDS, dtype=np.uint64)[:, None] + np.zeros(len(sets), np.uint64)
    for row in values.reshape(BANDS, BAND_VALUES, -1).transpose(1, 0, 2):
        keys = mix(keys * np.uint64(0x9FB21C651E98DF25) + row)
    return keys.T


def _signatures(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, texts in text_blocks(batch.column("text")):
                sets = shingle_sets(texts, words)
                full = [s for s in sets if len(s)]
                keys = np.zeros((len(sets), BANDS), np.uint64)
                if full:
                    keys[[len(s) > 0 for s in sets]] = band_keys(full)
                marks = np.array([(s.sum(), mix(s ^ np.uint64(0xA0761D6478BD642F)).sum()) for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(i, j - i), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(marks[:, 0].view(np.int64)), pa.array(marks[:, 1].view(np.int64)),
                    pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), BANDS)
                    .cast(pa.list_(pa.int64()))], ["id", "n_shingles", "mark", "other_mark", "bands"])
    return sign


def _held_back(filter_bytes):
    """Only the texts whose keys are in the filter, and a few others."""
    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = np.frombuffer(filter_bytes.value, np.uint8)
        for batch in batches:
            known = holds(full, batch.column("key").to_numpy().view(np.uint64))
            yield batch.select(["id", "text"]).filter(pa.array(known))
    return hold


def _sets(words: int):
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, texts in text_blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(i, j - i), batch.column("cluster").slice(i, j - i),
                     pa.array([s.tobytes() for s in shingle_sets(texts, words)], pa.binary())],
                    ["id", "cluster", "shingles"])
    return expand


def similar(sets: list[np.ndarray], share: float) -> np.ndarray:
    """Boolean matrix of the sets that share ``share`` of their union, from all their elements."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(256, 4_000_000 // len(sets))
    for low in range(0, int(shared.sum()), step):
        i, j = np.searchsorted(column, (low, low + step))
        part = np.zeros((len(sets), step), np.float32)
        part[owner[i:j], column[i:j] - low] = 1
        common += part @ part.T
    size = np.array([len(s) for s in sets], float)
    linked = np.empty(common.shape, bool)
    for i in range(0, len(sets), 256):
        some = common[i:i + 256].astype(float)
        linked[i:i + 256] = 100 * some >= round(100 * share) * (size[i:i + 256, None] + size - some)
    np.fill_diagonal(linked, False)
    return linked


def _compare(share: float):
    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        a, b = stars(similar(sets, share), table.column("id").to_numpy())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return compare


def near_groups(texts: DataFrame, words: int = 2, share: float = 0.8) -> DataFrame:
    """Groups of texts (id, text): id, n_shingles and component_id, the smallest id of the group.

    Texts are linked if their sets of ``words``-word shingles, A-Z lower-cased,
    share ``share`` of their union. A text of fewer words is one shingle; one
    without words has none and stands alone, as does a row without an id.
    """
    spark, texts = texts.sparkSession, texts.select("id", "text")
    signed = saved(texts.mapInArrow(
        _signatures(words), "id long, n_shingles long, mark long, other_mark long, bands array<long>"), "signatures")
    identity = ["n_shingles", "mark", "other_mark"]
    classes = saved(signed.where("n_shingles > 0 and id is not null").groupBy(*identity)
                    .agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "classes")
    banded = classes.select("id", F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    clusters = components(banded.join(pivots, "band").select(F.col("pivot").alias("a"), F.col("id").alias("b")))
    candidates = clusters.select("id", F.col("component").alias("cluster"))
    # Most texts are no candidates; a filter holds them back before the join moves any.
    known = spark.sparkContext.broadcast(key_filter(
        candidates.select(F.xxhash64("id"))))
    likely = texts.withColumn("key", F.xxhash64("id")).mapInArrow(_held_back(known), "id long, text string")
    # A repeated id may stand for several texts; each of them is compared.
    sets = (likely.join(candidates, "id").mapInArrow(_sets(words), "id long, cluster long, shingles binary"))
    dealt = in_blocks(saved(sets, "shingle-sets"), "cluster", "id", F.length("shingles") / 8 + BLOCK_SHINGLES / BLOCK_TEXTS, BLOCK_SHINGLES)
    links = (dealt.select("id", "shingles", "cluster", "first", "second").groupBy("cluster", "first", "second")
             .applyInArrow(_compare(share), "a long, b long"))
    linked = components(links)
    least = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    grouped = classes.drop("bands").join(linked.join(least, "component").drop("component"), "id", "left").select(
        *identity, F.coalesce("component_id", "id").alias("component_id"))
    return (signed.join(grouped, identity, "left")
            .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
                    .alias("component_id")))


def near_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents, by two-word shingles and a similarity of 0.8.

    Returns doc_id, n_shingles, component_id (smallest doc_id of the group) and
    kept (true for that document). Null and empty texts are linked with nothing.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = near_groups(documents.select(F.col("doc_id").alias("id"), "text"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_copies(documents: DataFrame, shingle_words: int = 5, share: float = 0.8) -> DataFrame:
    """Keep one document of each group of near copies: the one that was read first."""
    rows = saved(documents.withColumn("_row", F.monotonically_increasing_id()), "near-copy-rows")
    groups = near_groups(rows.select(F.col("_row").alias("id"), "text"), shingle_words, share)
    return rows.join(groups.where("id = component_id").select(F.col("id").alias("_row")), "_row").select(
        documents.columns)
