"""Remove bytes that lie in a long string found elsewhere in the corpus.

Every window of SPAN bytes is assigned to its anchor: the 32-byte gram within
it that has the least hash. Equal windows have equal anchors, wherever they
stand, so only neighbouring windows with a common anchor (a run, under two spans
long) travel together, and only if their anchor occurs more than once. Runs with the
same bytes are merged before the windows of different runs are compared. That
way the long copies and common passages of a corpus are handled once each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veloledger.llm.key_filter import holds, key_filter
from veloledger.llm.words import mix, running_hash, span_hash, text_blocks, utf8
from veloledger.session import saved

SPAN, GRAM = 200, 32
_WIDTH = SPAN - GRAM + 1
#: Runs whose windows are compared at once; runs of one anchor stay together.
BATCH_RUNS = 20_000
#: Different runs of an anchor beyond which its windows are compared one by one, by all tasks.
CROWDED_RUNS = 20_000


def _anchors(grams: np.ndarray) -> np.ndarray:
    """Position of the least of each _WIDTH neighbouring hashes, the first of equal ones."""
    n = len(grams) - _WIDTH + 1
    padded = np.full(-(-len(grams) // _WIDTH) * _WIDTH, 2**64 - 1, np.uint64)
    padded[:len(grams)] = (grams & np.uint64(2**64 - 2**32)) | np.arange(len(grams), dtype=np.uint64)
    rows = padded.reshape(-1, _WIDTH)
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(rows, axis=1).ravel()
    return (np.minimum(after[:n], before[_WIDTH - 1:_WIDTH - 1 + n]) & np.uint64(2**32 - 1)).astype(np.int64)


def runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor hash, text, first byte (in all texts joined), bytes, and hash sums."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sums = running_hash(data)
    if len(data) < SPAN:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none, sums
    start = np.arange(len(data) - GRAM + 1)
    grams = span_hash(sums, start, start + GRAM)
    anchor = _anchors(grams)
    ends = np.cumsum([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[:len(anchor)]
    inside = np.arange(len(anchor)) + SPAN <= ends[owner]
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    first = np.flatnonzero(new)
    return grams[anchor[first]], owner[first], first, np.flatnonzero(last) - first + SPAN, sums


def _anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [runs(texts)[0] for _, _, texts in text_blocks(batch.column("text"))]
        if found:
            anchors, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "n"])


def _places(row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A key for a run's place: its document's and its first byte."""
    return mix(row.view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + at.astype(np.uint64))


def _repeated_runs(filter_bytes, with_bytes: bool):
    """Runs whose anchor (or, ``with_bytes``, whose place) is in the filter."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = np.frombuffer(filter_bytes.value, np.uint8)
        for batch in batches:
            row, other = (batch.column(c).to_numpy() for c in ("row", "other"))
            for i, _, texts in text_blocks(batch.column("text")):
                anchor, owner, first, size, sums = runs(texts)
                offset = np.cumsum([0] + [len(t) for t in texts])
                place = _places(row[i + owner], first - offset[owner])
                keep = holds(full, place if with_bytes else anchor)
                anchor, owner, first, size, place = (x[keep] for x in (anchor, owner, first, size, place))
                columns = {"anchor": pa.array(anchor.view(np.int64)),
                           "mark": pa.array(span_hash(sums, first, first + size).view(np.int64))}
                if with_bytes:
                    data = b"".join(texts)
                    columns["place"] = pa.array(place.view(np.int64))
                    columns["bytes"] = pa.array([data[a:a + n] for a, n in zip(first.tolist(), size.tolist())],
                                                pa.binary())
                else:
                    columns |= {"row": pa.array(row[i + owner]), "other": pa.array(other[i + owner]),
                                "at": pa.array(first - offset[owner]), "windows": pa.array(size - SPAN + 1),
                                "place": pa.array(place.view(np.int64))}
                yield pa.RecordBatch.from_pydict(columns)
    return find


def repeated_windows(contents: list[bytes], times: np.ndarray) -> list[list[dict]]:
    """Ranges [low, high) of each run's windows that occur twice or more, counting each run ``times``."""
    sums = running_hash(np.frombuffer(b"".join(contents), np.uint8))
    windows = np.array([len(c) - SPAN + 1 for c in contents])
    begin = np.cumsum([0] + [len(c) for c in contents[:-1]])
    owner = np.repeat(np.arange(len(contents)), windows)
    ends = np.cumsum(windows)
    place = np.arange(ends[-1]) - np.repeat(ends - windows, windows)
    start = begin[owner] + place
    _, same = np.unique(span_hash(sums, start, start + SPAN), return_inverse=True)
    repeated = np.zeros(len(same) + 2, np.int8)
    repeated[1:-1] = np.bincount(same, times[owner])[same] > 1
    edge = np.diff(repeated)
    # A range ends with its run.
    low = np.flatnonzero((edge[:-1] == 1) | (repeated[1:-1] > 0) & (place == 0))
    high = np.flatnonzero((edge[1:] == -1) | (repeated[1:-1] > 0) & (place == windows[owner] - 1))
    found: list[list[dict]] = [[] for _ in contents]
    for a, b in zip(low.tolist(), high.tolist()):
        found[owner[a]].append({"low": int(place[a]), "high": int(place[b]) + 1})
    return found


_RANGES = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of single runs; a task has its runs sorted by anchor, and compares some anchors at a time."""
    def compared(table: pa.Table) -> pa.RecordBatch:
        times = table.column("n").to_numpy()
        ranges = repeated_windows(table.column("bytes").to_pylist(), times)
        keep = pa.array([bool(r) and n == 1 for r, n in zip(ranges, times)])
        return pa.RecordBatch.from_arrays([table.column(c).combine_chunks() for c in ("anchor", "mark")]
                                          + [pa.array(ranges, _RANGES)], ["anchor", "mark", "ranges"]).filter(keep)
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= BATCH_RUNS:
            table = pa.Table.from_batches(held)
            anchor = table.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield compared(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                rows -= whole
    if rows:
        yield compared(pa.Table.from_batches(held))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window of each run: its hash and its place in the run."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            contents = part.column("bytes").to_pylist()
            sums = running_hash(np.frombuffer(b"".join(contents), np.uint8))
            windows = np.array([len(c) - SPAN + 1 for c in contents])
            owner = np.repeat(np.arange(len(contents)), windows)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = np.cumsum([0] + [len(c) for c in contents[:-1]])[owner] + place
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(pa.array(owner)) for c in ("anchor", "mark", "n")),
                 pa.array(span_hash(sums, start, start + SPAN).view(np.int64)), pa.array(place)],
                ["anchor", "mark", "n", "window", "at"])


def _compare_crowded(contents: DataFrame) -> DataFrame:
    """What :func:`_compare` gives, for anchors with any number of runs: windows meet by their own hashes."""
    windows = contents.mapInArrow(_windows, "anchor long, mark long, n long, window long, at long")
    repeated = windows.groupBy("window").agg(F.sum("n").alias("_times")).where("_times > 1").select("window")
    in_run = Window.partitionBy("anchor", "mark").orderBy("at")
    return (windows.where("n = 1").join(repeated, "window")
            .withColumn("_range", F.col("at") - F.row_number().over(in_run))
            .groupBy("anchor", "mark", "_range").agg(F.min("at").cast("int").alias("low"),
                                                     (F.max("at") + 1).cast("int").alias("high"))
            .groupBy("anchor", "mark").agg(F.collect_list(F.struct("low", "high")).alias("ranges")))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(utf8(batch.column("text")), batch.column("spans").to_pylist()):
            kept, at, removed, n = [], 0, 0, 0
            for span in sorted(spans or [], key=lambda s: s["low"]):
                if span["low"] > at or not n:
                    kept.append(text[at:span["low"]])
                    n += 1
                    removed -= span["low"]
                    at = span["high"]
                    removed += at
                elif span["high"] > at:
                    removed += span["high"] - at
                    at = span["high"]
            kept.append(text[at:])
            rows.append((len(text), removed, n, b"".join(kept)))
        sizes, removed, n, kept = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(n, pa.int64()),
            pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove all bytes covered by a 200-byte string that also starts anywhere else.

    Takes doc_id and text (null is empty). Strings are judged on the input, lie
    within one text, and may overlap. Returns doc_id, n_bytes, n_removed, n_spans
    (removed runs), kept_sha256 and kept (the bytes left; characters may be cut).
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"),
                             F.xxhash64("text", "doc_id", F.lit(1)).alias("other"))
    anchors = saved(texts.select("text").mapInArrow(_anchor_counts, "anchor long, n long").groupBy("anchor")
                    .agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    share = documents.sparkSession.sparkContext.broadcast
    source = texts.select("text", "row", "other")
    found = saved(source.mapInArrow(
        _repeated_runs(share(key_filter(anchors)), False),
        "anchor long, mark long, row long, other long, at long, windows long, place long"), "repeated-runs")
    contents = saved(found.groupBy("anchor", "mark").agg(
        F.count("*").alias("n"), F.min("place").alias("place"), F.max("windows").alias("windows")), "run-contents")
    # All windows of a run found twice are repeated. Those of a single run are compared
    # with the other runs of its anchor, for which one copy of each is read again.
    mixed = contents.groupBy("anchor").agg(F.count("*").alias("_all"), F.min("n").alias("_least")).where(
        "_all > 1 and _least = 1").select("anchor", (F.col("_all") > CROWDED_RUNS).alias("crowded"))
    chosen = saved(contents.join(mixed, "anchor").select("anchor", "mark", "place", "n", "crowded"),
                   "compared-runs")
    known = share(key_filter(chosen.select("place")))
    pieces = source.mapInArrow(_repeated_runs(known, True), "anchor long, mark long, place long, bytes binary")
    # Rows that are the same in all columns have the same places.
    def copies(of: DataFrame) -> DataFrame:
        return (pieces.join(of, ["anchor", "mark", "place"]).groupBy("anchor", "mark")
                .agg(F.first("bytes").alias("bytes"), F.first("n").alias("n")))

    single = (copies(chosen.where("not crowded")).repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_compare, "anchor long, mark long, ranges array<struct<low:int,high:int>>"))
    if not chosen.where("crowded").isEmpty():
        single = single.unionByName(_compare_crowded(copies(chosen.where("crowded"))))
    whole = contents.where("n > 1").select("anchor", "mark", F.array(F.struct(
        F.lit(0).alias("low"), F.col("windows").cast("int").alias("high"))).alias("ranges"))
    ranges = whole.unionByName(single)
    spans = (found.drop("windows", "place").join(ranges, ["anchor", "mark"]).select("row", "other", "at", F.explode("ranges").alias("r"))
             .groupBy("row", "other").agg(F.collect_set(F.struct(
                 (F.col("at") + F.col("r.low")).alias("low"), (F.col("at") + F.col("r.high") + SPAN - 1).alias("high")))
                 .alias("spans")))
    return texts.join(spans, ["row", "other"], "left").select("doc_id", "text", "spans").mapInArrow(
        _keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_span_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of each document: sizes, removed runs and a digest."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeats(documents).drop("kept")
