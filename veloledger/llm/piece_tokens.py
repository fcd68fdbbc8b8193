"""Encode texts as SentencePiece ids and decode them.

The text is cut into marked words: a word mark for each space, and what follows
it. The distinct marked words of a batch are sorted, so that they form a trie
in depth-first order, and a forward (Viterbi) pass runs over that trie: the
best last piece of every prefix is found once and reused by all words that
share the prefix.

In a byte-pair model, whether two pieces may follow each other depends on the
order of merges only. The forward pass therefore allows just those pairs that
merging would leave apart. Exactly one path remains for each word, and it is
the segmentation that the SentencePiece library gives.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from veloledger.llm.words import text_ranges

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words whose ids are kept from one batch to the next, about.
KNOWN_WORDS = 150_000
#: Pairs of pieces whose fit is kept.
KNOWN_PAIRS = 300_000


class PieceModel:
    """Pieces of a byte-pair SentencePiece model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size, sp = self.library.vocab_size(), self.library
        self.text = [sp.id_to_piece(i) for i in range(size)]
        special = [sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.text) if not special[i]}
        self.byte = {int(p[1:-1], 16): i for i, p in enumerate(self.text) if sp.is_byte(i)}
        if len(self.byte) != 256 or any(MARK in p.lstrip(MARK) or p.startswith(MARK * 2) and p.strip(MARK)
                                        for p in self.ids):
            raise ValueError("needs a byte-pair model with byte fallback whose pieces don't cross words")
        self.longest = max(map(len, self.ids))
        #: When a piece is made by merging; single characters are there from the start.
        self.made = {i: -sp.get_score(i) if len(p) > 1 else -1.0 for p, i in self.ids.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        for piece, i in sorted(self.ids.items(), key=lambda x: self.made[x[1]]):
            if len(piece) > 1 and piece.strip(MARK):
                self._split(piece, i)
        self.four = [i.to_bytes(4, "little") for i in range(size)]
        self.apart: dict[tuple[int, int], bool] = {}
        self.blank: dict[int, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.bytes = [bytes([int(p[1:-1], 16)]) if sp.is_byte(i) else b"" if special[i]
                      else p.replace(MARK, " ").encode() for i, p in enumerate(self.text)]

    def _split(self, piece: str, i: int) -> None:
        """Find the two pieces that merge into ``piece`` last; a piece that merging never makes is dropped."""
        for k in range(1, len(piece)):
            a, b = self.ids.get(piece[:k]), self.ids.get(piece[k:])
            if a is not None and b is not None and max(self.made[a], self.made[b]) < self.made[i] \
                    and self._stays_apart(a, b, below=2 * self.made[i]):
                self.halves[i] = a, b
                return
        del self.ids[piece]

    def _stays_apart(self, a: int, b: int, below: float = float("inf")) -> bool:
        """Whether merging the characters of pieces a and b leaves the two, as far as merges under ``below`` go.

        Merges are undone from the last to the first. At every moment the two
        pieces next to the border must not have merged with each other before
        one of them went into its own larger piece.
        """
        until = below
        while True:
            both = self.ids.get(self.text[a] + self.text[b])
            if both is not None and 2 * self.made[both] < until:
                return False
            when_a, when_b = self.made[a], self.made[b]
            if when_a < 0 and when_b < 0:
                return True
            if when_a > when_b:
                until, a = 2 * when_a, self.halves[a][1]
            else:  # of equal merges the left one comes first, also before the right piece's own
                until, b = 2 * when_b + 1, self.halves[b][0]

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Piece ids (int32, little endian) of each distinct word, with one mark before it."""
        find, apart, longest, four = self.ids.get, self.apart, self.longest, self.four
        codes: dict[str, bytes] = {}
        last = [0]  # by length of the prefix: its last piece, or -1 for a character without a piece
        path = [b""]  # and the ids of all its pieces
        before = ""
        for word in sorted(words):
            marked = MARK + word
            shared, most = 0, min(len(before), len(marked))
            while shared < most and before[shared] == marked[shared]:
                shared += 1
            del last[shared + 1:], path[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                for start in range(end - 1, end - 1 - longest if end > longest else -1, -1):
                    piece = find(marked[start:end])
                    if piece is None:
                        continue
                    if not start or (previous := last[start]) < 0:
                        break
                    fits = apart.get((previous, piece))
                    if fits is None:
                        fits = apart[previous, piece] = self._stays_apart(previous, piece)
                    if fits:
                        break
                else:
                    last.append(-1)
                    path.append(path[end - 1] + b"".join(four[self.byte[b]] for b in marked[end - 1].encode()))
                    continue
                last.append(piece)
                path.append(path[start] + four[piece])
            before = marked
            codes[word] = path[-1]
        if len(apart) > KNOWN_PAIRS:
            apart.clear()
        return codes

    def blanks(self, n: int) -> bytes:
        """Piece ids of n word marks in a row; they merge after all else, so the library's answer holds."""
        if n not in self.blank:
            self.blank[n] = np.array(self.library.encode(" " * (n - 1)) if n > 1 else [self.ids[MARK]], "<i4").tobytes()
        return self.blank[n]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text (int32, little endian)."""
        split = [t.replace(MARK, " ").split(" ") if t else [] for t in texts]
        words = {w for words in split for w in words}
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        codes = self.known
        codes.update(self.encode_words(words.difference(codes)))
        if "" not in words:
            return [b"".join(map(codes.__getitem__, words)) for words in split]
        lone, found = codes[""], []
        for words in split:
            if "" not in words:
                found.append(b"".join(map(codes.__getitem__, words)))
                continue
            parts, run = [], 0
            for word in words:
                if not word:
                    run += 1
                    continue
                code = codes[word]
                if run:  # the word's own mark joins the blanks unless it went into a piece of the word
                    if code[:4] == lone:
                        run, code = run + 1, code[4:]
                    parts.append(self.blanks(run))
                    run = 0
                parts.append(code)
            found.append(b"".join(parts) + (self.blanks(run) if run else b""))
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the space that encoding puts first; invalid bytes become U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids))
        return text[text[:1] == b" ":].decode(errors="replace")


@lru_cache(2)
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def read_model(path: str | None = None) -> bytes:
    """The model file's content; by default that of MODEL_FILE in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded(text: Column | str, model: bytes) -> Column:
    """Column of piece ids; none for null and empty texts."""
    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        codes, parts = _loaded(model), [pa.array([], pa.list_(pa.int32()))]
        for start, end in text_ranges(texts):
            values = codes.encode(texts[start:end].to_pylist())
            ends = np.cumsum([0] + [len(v) // 4 for v in values], dtype=np.int64)
            parts.append(pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(values), "<i4"))))
        return pa.concat_arrays(parts)
    return encode(text)


def decoded(ids: Column | str, model: bytes) -> Column:
    """Column of the texts of piece ids; null ids count as none."""
    @F.arrow_udf(StringType())
    def decode(lists: pa.Array) -> pa.Array:
        codes = _loaded(model)
        return pa.array([codes.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in lists], pa.string())
    return decode(ids)


def encode_documents(documents: DataFrame, model: bytes | None = None) -> DataFrame:
    """Add piece_ids to documents."""
    return documents.withColumn("piece_ids", encoded("text", model or read_model()))


def piece_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again.

    Returns doc_id, n_pieces, piece_ids and decoded (the text from the ids; it
    equals the original except that U+2581 becomes a space, and null is empty).
    """
    model = read_model()
    ids = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), model)
    return ids.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                      decoded("piece_ids", model).alias("decoded"))
