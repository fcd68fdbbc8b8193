"""Score texts with a model of word pairs whose counts are kept in log-frequency Bloom filters.

A pair of neighbouring words is entered into a filter once for each level that
its count reaches, and probing level after level gives the count back, rounded
down. The filter of a large corpus doesn't fit into one place, so it is cut into
segments by the pairs' hashes. Each block of texts sends its distinct pairs to
the segments that own them and gets the levels back in the same order.
Single words are counted in the same way, but exactly; they smooth the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veloledger.llm.key_filter import LEVELS, CountFilter
from veloledger.llm.words import hashed_words, mix, text_blocks
from veloledger.session import saved

#: Bytes of the texts whose words are looked up together, about, and most texts of them.
BLOCK_BYTES, BLOCK_TEXTS = 1 << 22, 8000
#: Bytes of text for each segment of the model, about.
SEGMENT_BYTES = 1 << 24

WORDS, PAIRS = 0, 1
END = np.uint64(0x27D4EB2F165667C5)


def _with_ends(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put END after each text's words; also returns where texts start, and the length of all."""
    starts = np.concatenate([[0], np.cumsum(counts + 1)])
    tokens = np.empty(starts[-1], np.uint64)
    ends = np.zeros(len(tokens), bool)
    ends[starts[1:] - 1] = True
    tokens[ends], tokens[~ends] = END, hashes
    return tokens, starts


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before it; a text's first word follows an END."""
    return mix(np.concatenate([[END], tokens[:-1]]).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + tokens)


def _packed(values: np.ndarray) -> bytes:
    """Integers with all their first bytes first, then all second ones: sorted or small ones compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the blocks of texts: by the row number of their first text."""
    size = n = block = 0
    for batch in batches:
        numbers = []
        for row, length in zip(batch.column("row").to_pylist(), batch.column("size").to_pylist()):
            if not n or n == BLOCK_TEXTS or size + length > BLOCK_BYTES:
                block, size, n = row, 0, 0
            size, n = size + length, n + 1
            numbers.append(block)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "doc_id", "text", "held_out")),
                                          pa.array(numbers, pa.int64())], ["row", "doc_id", "text", "held_out", "block"])


class _Block:
    """Distinct words and pairs of a block of texts, sorted, with their counts in its training texts."""

    def __init__(self):
        self.parts: dict[int, list] = {WORDS: [], PAIRS: []}

    def add(self, texts: list[bytes], held_out: np.ndarray) -> None:
        tokens, starts = _with_ends(*hashed_words(texts))
        trained = np.repeat(~held_out, np.diff(starts))
        for kind, keys in ((WORDS, tokens), (PAIRS, _pairs(tokens))):
            found, where = np.unique(keys, return_inverse=True)
            self.parts[kind].append((found, np.bincount(where[trained], minlength=len(found)).astype(np.uint32)))

    def counts(self, kind: int) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(x) for x in zip(*self.parts[kind]))
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return keys[first], np.add.reduceat(n, first, dtype=np.uint32)


def _questions(segments: int):
    """The distinct words and pairs of each block, a row for each segment that owns some of them.

    A file that is read by several tasks may cut a block into pieces, each of which asks for
    itself; ``piece`` is the row number of its first text.
    """
    def send(number: int, piece: int, block: _Block) -> Iterator[pa.RecordBatch]:
        for kind in (WORDS, PAIRS):
            keys, n = block.counts(kind)
            owner, inside = _segment(keys, segments)
            owner, first = np.unique(owner, return_index=True)
            # Inside a segment 32 bits tell pairs apart well enough for a filter; words need all.
            keys = keys if kind == WORDS else inside
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(owner), kind)), pa.array(owner.astype(np.int64)),
                *(pa.array(np.full(len(owner), x), pa.int64()) for x in (number, piece)),
                *(pa.array([_packed(x) for x in np.split(column, first[1:])], pa.binary()) for column in (keys, n))],
                ["kind", "segment", "block", "piece", "keys", "counts"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number, piece = _Block(), None, 0
        for batch in batches:
            numbers, held_out = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "held_out"))
            edges = np.flatnonzero(np.diff(numbers, prepend=-1)).tolist()
            for at, until in zip(edges, [*edges[1:], len(numbers)]):
                if numbers[at] != number:
                    if number is not None:
                        yield from send(number, piece, block)
                    block, number, piece = _Block(), numbers[at], batch.column("row")[at].as_py()
                for i, j, texts in text_blocks(batch.column("text").slice(at, until - at)):
                    block.add(texts, held_out[at + i:at + j])
        if number is not None:
            yield from send(number, piece, block)
    return ask


def _segment(keys: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The segments of 64-bit keys and 32 bits for their places inside; both grow with the keys."""
    high, low, n = keys >> np.uint64(32), keys & np.uint64(2**32 - 1), np.uint64(segments)
    return (high * n + (low * n >> np.uint64(32))) >> np.uint64(32), (keys * n >> np.uint64(32)).astype(np.uint32)


def _answers(rows: pa.Table) -> pa.Table:
    """One segment's answers to all blocks: exact counts of words, or levels of pairs.

    The first row also has the segment's share of the sums over all training texts: tokens,
    distinct ones, and tokens whose word or pair comes more than once.
    """
    kind = rows.column("kind")[0].as_py()
    keys = [_unpacked(x.as_py(), np.uint64 if kind == WORDS else np.uint32) for x in rows.column("keys")]
    own = np.concatenate([_unpacked(x.as_py(), np.uint32) for x in rows.column("counts")])
    ends = np.cumsum([len(k) for k in keys])[:-1]
    keys = np.concatenate(keys)
    found, where = np.unique(keys, return_inverse=True)
    total = np.bincount(where, own, len(found)).astype(np.int64)
    if kind == WORDS:
        answers = total[where]
    else:
        trained = total > 0
        answers = CountFilter(found[trained].astype(np.uint64), total[trained]).levels(found.astype(np.uint64))[where]
    sums = np.zeros((3, len(rows)), np.int64)
    sums[:, 0] = total.sum(), (total > 0).sum(), total[total > 1].sum()
    return pa.table([*(rows.column(c) for c in ("kind", "segment", "block", "piece")),
                     pa.array([_packed(x) for x in np.split(answers, ends)], pa.binary()), *map(pa.array, sums)],
                    ["kind", "segment", "block", "piece", "answers", "tokens", "distinct", "again"])


def _score(known: float, total: int, distinct: int):
    """Scores of a block's texts from the answers to its words and pairs."""
    def piece_scores(column: pa.Array, count: np.ndarray, level: np.ndarray) -> Iterator[list[np.ndarray]]:
        parts = [_with_ends(*hashed_words(texts)) for _, _, texts in text_blocks(column)]
        # The distinct words and pairs in order are those that the answers stand for.
        words, pairs = (np.unique(np.concatenate([keys(t) for t, _ in parts])) for keys in (lambda t: t, _pairs))
        times = np.concatenate([[0], LEVELS])[level]
        for tokens, starts in parts:
            own = count[np.searchsorted(words, tokens)].astype(float)
            before = np.concatenate([[0.0], own[:-1]])
            before[starts[:-1]] = count[np.searchsorted(words, END)]
            base = (own + 1) / (total + distinct + 1)
            follow = np.minimum(times[np.searchsorted(pairs, _pairs(tokens))], before)
            smooth = np.where(before > 0, known * follow / np.maximum(before, 1) + (1 - known) * base, base)
            yield [np.diff(starts), *(np.add.reduceat(x, starts[:-1]) for x in
                                      ((own > 0).astype(np.int64), np.log10(base), np.log10(smooth)))]

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = texts.sort_by("row").combine_chunks()
        answers = answers.sort_by([(c, "ascending") for c in ("piece", "kind", "segment")])
        piece, kind = answers.column("piece").to_numpy(), answers.column("kind").to_numpy()
        pieces = np.unique(piece)
        ends = [*np.searchsorted(texts.column("row").to_numpy(), pieces[1:]).tolist(), len(texts)]
        found = []
        for number, start, end in zip(pieces, [0, *ends], ends):
            told = (np.concatenate([_unpacked(a, as_kind) for a in answers.column("answers").filter(
                pa.array((piece == number) & (kind == which))).to_pylist()])
                for which, as_kind in ((WORDS, np.int64), (PAIRS, np.uint8)))
            found += piece_scores(texts.column("text").slice(start, end - start).combine_chunks(), *told)
        found = [np.concatenate(x) for x in zip(*found)]
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"),
                         "n_tokens": found[0].astype(np.int64), "n_known": found[1], "base_score": found[2],
                         "score": found[3]})
    return score


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score all documents (doc_id, text) with a model of those that aren't ``held_out``.

    A-Z are lower-cased; each text ends with a token of its own, so null and
    empty texts have one token. Returns doc_id, held_out, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (log10 of add-one
    smoothed word probabilities) and score (log10 probability of the model).
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    texts = saved(documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                                   F.monotonically_increasing_id().alias("row"), size.alias("size"))
                  .mapInArrow(_in_blocks, "row long, doc_id long, text string, held_out boolean, block long"),
                  "blocked-texts")
    segments = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SEGMENT_BYTES + 1
    asked = texts.select("row", "text", "held_out", "block").mapInArrow(
        _questions(segments), "kind long, segment long, block long, piece long, keys binary, counts binary")
    answers = saved(asked.groupBy("kind", "segment").applyInArrow(
        _answers, "kind long, segment long, block long, piece long, answers binary, tokens long, distinct long, again long"),
        "answers")
    sums = {row["kind"]: row for row in answers.groupBy("kind").agg(*(F.sum(c).alias(c) for c in ("tokens", "distinct", "again")))
            .collect()}
    total, distinct = (sums[WORDS]["tokens"], sums[WORDS]["distinct"]) if sums else (0, 0)
    # What to expect of other texts: the share of words known with their pair, if each were left out in turn.
    known = sums[PAIRS]["again"] / (total + 1) if sums else 0
    scored = texts.groupBy("block").cogroup(answers.drop("tokens", "distinct", "again").groupBy("block")).applyInArrow(
        _score(known, total, distinct), "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                        "base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def score_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a seventh of them, chosen by doc_id, isn't learned from."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(documents, held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
