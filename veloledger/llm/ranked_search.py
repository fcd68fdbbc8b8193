"""Rank documents for queries by the terms that they share, term at a time with few accumulators.

Documents are searched in blocks. A query's terms are taken rarest first, and
every document that has one gets an accumulator for its score. Once the terms
that are left can't lift a new document to the k-th best partial score, no more
accumulators are made; those that exist are still updated with every term. So
the common terms, which most documents hold, cost little, and the k best
documents of a block are exact. The best of all blocks are the best of all.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veloledger.llm.words import blocks, hashed_words, utf8
from veloledger.session import saved

#: Bytes of query texts that are searched together, about; more take further passes.
QUERY_BYTES = 1 << 23

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _documents(wanted) -> Callable:
    """Blocks of documents with the places of the ``wanted`` terms (sorted hashes)."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = wanted.value
        for batch in batches:
            texts, lengths, found = utf8(batch.column("text")), [], []
            for i, j in blocks(texts):
                hashes, counts = hashed_words(texts[i:j], apart=_APART)
                lengths.append(counts)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                # One number stands for a term and the document that holds it.
                found.append((at[hit] << 32) + np.repeat(np.arange(i, j), counts)[hit])
            if not texts:
                continue
            places, times = np.unique(np.concatenate(found), return_counts=True)
            lengths = np.concatenate(lengths)
            yield pa.RecordBatch.from_arrays([
                pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
                *(pa.array([x.tobytes()], pa.binary()) for x in (
                    batch.column("id").to_numpy(), lengths.astype(np.int64), places, times.astype(np.int32)))],
                ["documents", "terms", "ids", "lengths", "places", "times"])
    return index


INDEX = "documents long, terms long, ids binary, lengths binary, places binary, times binary"


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each block hold each term."""
    for batch in batches:
        for places in batch.column("places"):
            term, n = np.unique(np.frombuffer(places.as_py(), np.int64) >> 32, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n)], ["term", "n"])


class Query(NamedTuple):
    """A query's distinct terms, rarest first, with their weights times how often the query has them."""
    number: int
    terms: np.ndarray
    weights: np.ndarray


def best(query: Query, first: np.ndarray, holder: np.ndarray, impact: np.ndarray, most: np.ndarray,
         size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block with an accumulator at the end, and their scores; the k best are among them.

    Term t is held by the documents ``holder[first[t]:first[t + 1]]`` with the
    impacts of the same places, ``most[t]`` at the most.
    """
    score, live = np.zeros(size, np.int64), np.zeros(size, bool)
    bounds = query.weights * most[query.terms]
    left = int(bounds.sum())
    closed = False
    for term, weight, bound in zip(query.terms.tolist(), query.weights.tolist(), bounds.tolist()):
        i, j = first[term], first[term + 1]
        if i == j:
            continue
        if not closed and size >= k:
            # Unused accumulators are 0, so this is 0 until k documents have scores.
            closed = left < np.partition(score, size - k)[size - k]
        docs, gain = holder[i:j], weight * impact[i:j]
        if closed:
            kept = live[docs]
            docs, gain = docs[kept], gain[kept]
        else:
            live[docs] = True
        score[docs] += gain
        left -= bound
    docs = np.flatnonzero(score > 0)
    return docs, score[docs]


def _search(queries, documents: int, terms: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, asked = queries.value
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths, places = (np.frombuffer(row[c], np.int64) for c in ("ids", "lengths", "places"))
                times = np.frombuffer(row["times"], np.int32).astype(np.int64)
                # Places are sorted by term.
                first = np.searchsorted(places >> 32, np.arange(vocabulary + 1))
                holder = places & (2**32 - 1)
                damp = 75 + 25 * lengths * documents // max(terms, 1)
                impact = 1_000_000_000 * times // (1000 * times + 12 * damp[holder])
                most = np.zeros(vocabulary, np.int64)
                held = np.flatnonzero(np.diff(first))
                if len(held):
                    most[held] = np.maximum.reduceat(impact, first[held])
                found = []
                for query in asked:
                    docs, score = best(query, first, holder, impact, most, len(ids), k)
                    order = np.lexsort((ids[docs], -score))[:k]
                    found.append((np.full(len(order), query.number), ids[docs[order]], score[order]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 ["query", "id", "score"])
    return search


def _search_all(documents: DataFrame, texts: list[tuple[int, bytes]], k: int) -> DataFrame:
    """The k best documents of each block for the queries (number, text)."""
    context = documents.sparkSession.sparkContext
    hashes, counts = hashed_words([text for _, text in texts], apart=_APART)
    wanted, terms = np.unique(hashes, return_inverse=True)
    index = saved(documents.mapInArrow(_documents(context.broadcast(wanted)), INDEX), "term-places")
    n, length = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    held = np.zeros(len(wanted), np.int64)
    for term, n_holders in index.select("places").mapInArrow(_holders, "term long, n long").groupBy("term").agg(
            F.sum("n")).toLocalIterator():  # a row for each term of the queries at most
        held[term] = n_holders
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)
    queries = []
    for (number, _), own in zip(texts, np.split(terms, np.cumsum(counts)[:-1])):
        own, repeats = np.unique(own, return_counts=True)
        rarest = np.argsort(held[own], kind="stable")
        queries.append(Query(number, own[rarest], (weight[own] * repeats)[rarest]))
    asked = context.broadcast((len(wanted), queries))
    return saved(index.mapInArrow(_search(asked, n, length, k), "query long, id long, score long"), "block-ranks")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best of ``documents`` (id, text) for each row of ``queries``, which has a column text.

    Returns the queries' other columns with rank (from 1), id and score, best first and
    equal scores by id. Only scores above 0 count, so a query may have fewer
    rows, and one without terms has none. Null texts have no terms; a document
    without an id is left out. Equal queries are answered once.

    A term that d of the n documents with terms hold weighs
    floor(1000 ln((2n + 2) / (2d + 1))). Its share rises with the times that a
    document has it, and falls with the document's length.
    """
    documents = documents.where("id is not null").select("id", "text")
    queries = saved(queries.distinct().withColumn("_query", F.monotonically_increasing_id()), "queries")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // QUERY_BYTES + 1
    found = []
    for part in range(parts):
        own = queries.where(F.pmod(F.xxhash64("_query"), F.lit(parts)) == part).select("_query", "text")
        texts = [(row["_query"], (row["text"] or "").encode()) for row in own.toLocalIterator()]
        if texts:
            found.append(_search_all(documents, texts, k))
    if not found:
        found = [queries.limit(0).select(F.col("_query").alias("query"), F.col("_query").alias("id"),
                                         F.col("_query").alias("score"))]
    ranks = found[0]
    for more in found[1:]:
        ranks = ranks.unionByName(more)
    # Spark keeps the first k of each task before it moves the rest.
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranks = ranks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = ("rank", "id", "score")
    own = [c for c in queries.columns if c not in ("_query", "text", *named)]
    return (queries.select("_query", *own).join(ranks.select(F.col("query").alias("_query"), F.struct(*named).alias("_best")),
                                                "_query")
            .select(*own, *(f"_best.{c}" for c in named)))


def benchmark_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best: item_id, rank, doc_id and score."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text")
    return rank_documents(documents, items).withColumnRenamed("id", "doc_id")
