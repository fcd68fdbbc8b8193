"""Find credentials in texts: known forms, and random-looking strings by entropy.

Known forms are assignments to password-like names, access key ids and long
hexadecimal strings. Beyond these, every long run of key characters is scanned
with a sliding window for each character class. The Shannon entropy of the
window is kept up to date from the counts of the character that enters and the
one that leaves. Windows at or over the class's limit are merged into spans,
unless the allow-list knows the string.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
KINDS = ("assign", "access", "hex", "random")

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType())]))

WINDOW = 20
#: Runs of key characters that hold a window at least.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Character classes and the bits a character that their windows need; the first class that fits holds.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),  # numbers are no secrets
    (re.compile(r"[0-9a-f-]+|[0-9A-F-]+"), 3.1),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7),
)
#: Strings that look random and are no secrets.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),  # UUID
    re.compile(r"[A-Za-z_/=+-]+"),  # words, paths and rules without any digit
    re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-].*"),  # dated names
)

_CLOGC = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def random_windows(string: str, least: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Merged spans of ``string`` whose windows have an entropy of ``least`` bits a character or more."""
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for i, char in enumerate(string):
        n = counts.get(char, 0)
        total += _CLOGC[n + 1] - _CLOGC[n] if n < window else 0.0
        counts[char] = n + 1
        if i + 1 < window:
            continue
        if math.log2(window) - total / window >= least - 1e-9:
            if i + 1 - window > end:
                if end >= 0:
                    yield start, end
                start = i + 1 - window
            end = i + 1
        gone = string[i + 1 - window]
        n = counts[gone]
        total -= _CLOGC[n] - _CLOGC[n - 1]
        counts[gone] = n - 1
    if end >= 0:
        yield start, end


def _left(start: int, end: int, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """What the known spans leave of the span from ``start`` to ``end``."""
    for _, low, high in sorted(known, key=lambda s: s[1]):
        if low < end and start < high:
            if start < low:
                yield start, low
            start = high
    if start < end:
        yield start, end


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets, by start and then by kind; code points, end exclusive."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    for begin, stop in runs:
        for kind, pattern, least in (("access", ACCESS, 20), ("hex", HEX, 24)):
            found += [(kind, *m.span()) for m in pattern.finditer(text, begin, stop) if len(m[0]) >= least]
    known = list(found)
    for begin, stop in runs:
        if any(p.fullmatch(text, begin, stop) for p in ALLOWED):
            continue
        # What known spans leave of a run is judged as if it stood alone.
        for first, last in _left(begin, stop, known):
            run = text[first:last]
            if any(p.fullmatch(run) for p in ALLOWED):
                continue
            least = next(bits for chars, bits in CLASSES if chars.fullmatch(run))
            found += [("random", first + start, first + end)
                      for start, end in (random_windows(run, least) if least < math.inf else ())
                      if any(c.isdigit() for c in run[start:end])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.arrow_udf(SPANS)
def find_secrets(texts: pa.Array) -> pa.Array:
    """Column function: the secrets of each text as an array (empty for null)."""
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] for t in texts.to_pylist()],
                    pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})))


@F.arrow_udf(StringType())
def masked(texts: pa.Array) -> pa.Array:
    """Column function: each text with its secrets replaced by ``[SECRET]``; null stays null."""
    def mask(text: str | None) -> str | None:
        if not text:
            return text
        parts, at = [], 0
        for _, start, end in secret_spans(text):
            if start >= at:
                parts += text[at:start], "[SECRET]"
            at = max(at, end)
        return "".join(parts) + text[at:] if parts else text
    return pa.array([mask(t) for t in texts.to_pylist()], pa.string())


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with masked texts; no row goes, all other columns stay."""
    return documents.withColumn("text", masked("text"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document.

    Returns doc_id; n_assign, n_access and n_hex; base_sha256, the digest of the
    listed spans of these known forms; and spans, the list of all spans, as
    ``kind:start:end`` joined by commas. A null or empty text has none.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = documents.select("doc_id", find_secrets("text").alias("_found"))
    known = F.filter("_found", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("_found", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("_found")).alias("spans"))
