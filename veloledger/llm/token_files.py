"""Store texts as compressed token ids, in the order of their documents.

Documents are sorted by id over the whole cluster, encoded with a byte-level
BPE tokenizer, and written as a Parquet table of segments. A segment holds
neighbouring documents: part and segment (its place in the order), doc_ids,
lengths (ids of each document, with the end id), common (its distinct ids, the
most frequent first), and blocks, the ids in the range coder's format (see
:mod:`veloledger.llm.range_coder`). Each segment can be read on its own, and so
can each block with its segment's common ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veloledger.llm import range_coder
from veloledger.llm.words import text_ranges
from veloledger.session import work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEGMENTS = "part int, segment int, doc_ids array<long>, lengths array<int>, common array<int>, blocks array<binary>"
#: Words whose ids are kept from one batch to the next, about.
KNOWN_WORDS = 400_000
#: A space that can't be told from the white space around it by looking at either side.
_MERGED_SPACE = r"\s\x20\s"


class WordTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Such tokenizers split texts before every space that a word follows, so ids
    of words with their space can be put together. Texts in which a space lies
    between other white space, or which hold a token added to the vocabulary
    (such as an end mark), are encoded as a whole.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.inseparable = re.compile("|".join([_MERGED_SPACE, *added]))
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for piece, i in vocabulary.items() if piece[0] == "Ġ"]] = True
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = []
        for at in range(0, len(texts), 256):
            found += [np.array(e.ids, "<i4").tobytes() for e in
                      self.tokenizer.encode_batch_fast(texts[at:at + 256], add_special_tokens=False)]
        return found

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many in one text; each one's ids begin with the next piece that has a space."""
        edged = [w for w in words if not w or w[0].isspace() or w[-1].isspace()]
        self.known.update(zip(edged, self._whole([" " + w for w in edged])))
        plain = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        for at in range(0, len(plain), 20_000):
            part = plain[at:at + 20_000]
            ids = b"".join(self._whole([" " + " ".join(part[i:i + 500]) for i in range(0, len(part), 500)]))
            starts = (4 * np.flatnonzero(self.spaced[np.frombuffer(ids, "<i4")])).tolist()
            self.known.update(zip(part, (ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text (int32, little endian)."""
        found: list[bytes | None] = [None] * len(texts)
        whole = [i for i, t in enumerate(texts) if self.inseparable.search(t)]
        for i, ids in zip(whole, self._whole([texts[i] for i in whole])):
            found[i] = ids
        split = {i: t.split(" ") for i, t in enumerate(texts) if found[i] is None}
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn(list({w for words in split.values() for w in words[1:]}.difference(self.known)))
        for (i, words), first in zip(split.items(), self._whole([words[0] for words in split.values()])):
            found[i] = first + b"".join(map(self.known.__getitem__, words[1:]))
        return found


@lru_cache(1)
def _tokenizer(definition: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return WordTokenizer(definition)


def _pack(definition: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, part = np.array([END_ID], "<i4").tobytes(), TaskContext.get().partitionId()
        for segment, batch in enumerate(b for b in batches if len(b)):
            ids = []
            for first, last in text_ranges(batch.column("text")):
                texts = batch.column("text")[first:last].to_pylist()
                ids += [i + end for i in _tokenizer(definition).encode([t or "" for t in texts])]
            lengths, ids = [len(i) // 4 for i in ids], np.frombuffer(b"".join(ids), "<i4")
            common = range_coder.by_frequency(ids)
            blocks = range_coder.encode(ids, common)
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([segment], pa.int32()),
                pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int32())), pa.array([common], pa.list_(pa.int32())),
                pa.array([blocks], pa.list_(pa.binary()))], ["part", "segment", "doc_ids", "lengths", "common", "blocks"])
    return pack


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.cumsum([0, *row["lengths"]], dtype=np.int64)
            ids = range_coder.decode(row["blocks"], int(ends[-1]), np.array(row["common"], "<u4")).tobytes()
            n = len(row["doc_ids"])
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * n, pa.int32()), pa.array([row["segment"]] * n, pa.int32()),
                pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1]), pa.array(np.diff(ends)),
                pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                ["part", "segment", "doc_id", "offset", "n_tokens", "ids"])


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Write the token ids of documents (doc_id, text) to ``folder``, in ascending doc_id order.

    ``tokenizer`` is the path of a definition file; by default TOKENIZER_FILE in
    the folder TOKENIZER_DIR. A null text is empty; null doc_ids come first.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    (documents.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(_pack(definition), SEGMENTS).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in token files: doc_id, start (ids before it), n_tokens, ids (32-bit little-endian) and ids_crc32."""
    table = spark.read.schema(SEGMENTS).parquet(folder)
    sizes = table.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = (sizes.groupBy("part").agg(F.sum("n").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier(Window.orderBy("part"))), F.lit(0)).alias("_part")))
    starts = (sizes.withColumn("_segment", F.coalesce(F.sum("n").over(
        earlier(Window.partitionBy("part").orderBy("segment"))), F.lit(0))).join(parts, "part")
        .select("part", "segment", (F.col("_part") + F.col("_segment")).alias("_start")))
    documents = table.mapInArrow(_unpack, "part int, segment int, doc_id long, offset long, n_tokens long, ids binary")
    documents = documents.withColumn("ids_crc32", F.crc32("ids"))  # before the join, which then needn't move ids
    return documents.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("_start") + F.col("offset")).alias("start"), "n_tokens", "ids", "ids_crc32")


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token files of all documents and read them back.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32, the CRC-32
    of the document's ids as 32-bit little-endian integers.
    """
    folder = work_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
