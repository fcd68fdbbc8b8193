"""Drop low-quality documents by rules that are learned and can be read.

Statistics of each text are plain Spark expressions. From the statistics of
labelled documents, sequential covering learns an ordered decision list: a rule
grows one threshold at a time on two thirds of the sample, is pruned on the
rest, and stands if it is right there; the documents it catches are then set
aside and the next rule is grown. The list becomes one conditional expression
that Spark compiles with the rest of the query.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veloledger.llm.words import WORD

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Words of a window that may repeat.
WINDOW = 5
#: Labelled documents that rules are learned from, at most.
SAMPLE_ROWS = 6_000
#: Share of low-quality documents among those that a rule catches, at least.
PRECISION = 0.99
#: What that share is at least with 95 % confidence, given all labelled documents that the rule catches.
SURE_PRECISION = 0.8
THRESHOLDS = 32

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body's functions read it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a window found twice or more in ``words``."""
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def repeated(ordered: Column) -> Column:
        same = F.transform(ordered, lambda e, k: F.when(
            (e["h"] == F.get(ordered, k + 1)["h"]) | (e["h"] == F.get(ordered, k - 1)["h"]), e["i"]))
        return F.array_sort(F.filter(same, lambda i: i.isNotNull()))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)

    def count(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            _let(_let(ordered, repeated), covered))

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(
        _let(F.transform(words, lambda word: F.xxhash64(word)), hashes), count))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add the STATISTICS of each text; a null text counts as empty, with 0 for all."""
    text = F.coalesce("text", F.lit(""))
    counted = (documents.withColumn("_words", F.array_remove(F.split(text, SPACES), ""))
               .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))))
    found = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words")),
        "n_upper": F.regexp_count(text, F.lit("\\p{Lu}")),
    }
    return counted.withColumns({k: v.cast("long") for k, v in found.items()}).drop("_words", "_lines")


def base_failed() -> Column:
    """Under ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def features() -> dict[str, Column]:
    """What rules may ask about: shares that don't depend on a text's length."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words, "duplicate_lines_per_word": F.col("n_dup_lines") / words,
        "upper_share": F.col("n_upper") / chars,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    value: float

    def holds(self, row: dict) -> bool:
        return (row[self.feature] >= self.value) is self.at_least


Rule = tuple[Condition, ...]


def _caught(rows: list[dict], rule: Rule) -> tuple[int, int]:
    """Low-quality rows that a rule catches, and all others that it catches."""
    hit = [r["low"] for r in rows if all(c.holds(r) for c in rule)]
    return sum(hit), len(hit) - sum(hit)


def _sure_share(p: int, n: int, z: float = 1.645) -> float:
    """Lower bound (Wilson's) of the share that ``p`` of ``p + n`` rows stand for."""
    total = p + n
    return (p + z * z / 2 - z * math.sqrt(p * n / total + z * z / 4)) / (total + z * z) if total else 0.0


def _best_condition(rows: list[dict], cuts: dict[str, list[float]]) -> tuple[float, Condition | None]:
    """The threshold that gains most information about low-quality rows."""
    low = sum(r["low"] for r in rows)
    before, best = math.log2(low / len(rows)), (0.0, None)
    for name, values in cuts.items():
        bins = [[0, 0] for _ in range(len(values) + 1)]
        for r in rows:
            bins[bisect_left(values, math.nextafter(r[name], math.inf))][r["low"]] += 1
        under_other = under_low = 0
        for (other, lows), value in zip(bins, values):
            under_other, under_low = under_other + other, under_low + lows
            for at_least, p, n in ((False, under_low, under_other),
                                   (True, low - under_low, len(rows) - low - under_other)):
                gain = p * (math.log2(p / (p + n)) - before) if p else 0.0
                if gain > best[0] + 1e-9:
                    best = gain, Condition(name, at_least, value)
    return best


def learn_rules(rows: list[dict], precision: float = PRECISION, most: int = 12) -> list[Rule]:
    """An ordered decision list for rows with feature values and low (1: low quality).

    Rows are taken as shuffled: every third one is held back for pruning.
    """
    grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    names = [k for k in (rows[0] if rows else ()) if k != "low"]
    cuts = {}
    for name in names:
        values = sorted(r[name] for r in grow)
        cuts[name] = sorted({values[len(values) * k // THRESHOLDS] for k in range(1, THRESHOLDS)}
                            | {values[-1 - len(values) * k // 1000] for k in range(0, 50, 7)}) if values else []
    rules: list[Rule] = []
    while len(rules) < most and any(r["low"] for r in grow):
        rule, left = (), grow
        while any(not r["low"] for r in left):
            _, condition = _best_condition(left, cuts)
            if condition is None:
                break
            rule, left = (*rule, condition), [r for r in left if condition.holds(r)]
        def worth(shorter: Rule) -> float:
            p, n = _caught(prune, shorter)
            return (p - n) / (p + n) if p + n else -1.0
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        p, n = _caught(prune, rule) if rule else (0, 0)
        # Few examples are enough for a rule without errors, if some of them are held back.
        if not p or p < precision * (p + n) or _sure_share(*_caught(grow + prune, rule)) < SURE_PRECISION:
            break
        rules.append(rule)
        grow, prune = ([r for r in part if not all(c.holds(r) for c in rule)] for part in (grow, prune))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as a column: false for documents that a rule catches."""
    columns, found = features(), F
    for rule in rules:
        test = F.lit(True)
        for c in rule:
            test &= columns[c.feature] >= c.value if c.at_least else columns[c.feature] < c.value
        found = found.when(test, F.lit(False))
    return found.otherwise(F.lit(True)) if rules else F.lit(True)


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> list[dict]:
    """Feature values and label of up to ``most`` labelled documents, in a shuffled order.

    ``labels`` has doc_id and quality (1: good, 0: low); a document with both
    labels counts as good, one without text is left out.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.max("quality").alias("_good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    known = text_statistics(documents.where("text is not null").join(F.broadcast(chosen), "doc_id"))
    rows = (known.groupBy("doc_id").agg(F.min(F.struct(*[v.alias(k) for k, v in features().items()])).alias("f"),
                                        F.first("_good").alias("good")).collect())
    rows.sort(key=lambda r: (hash((r["doc_id"] * 0x9E3779B97F4A7C15) % 2**61), r["doc_id"]))
    return [r["f"].asDict() | {"low": int(r["good"] == 0)} for r in rows]


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the statistics, base_failed and kept (false if base_failed or caught by a learned rule)."""
    rules = learn_rules(labelled_sample(documents, labels))
    judged = text_statistics(documents).withColumn("base_failed", base_failed())
    # A filter on a generated column stays above it; pushed down, it would work out the statistics many times.
    return judged.withColumn("kept", F.explode(F.array(~F.col("base_failed") & verdict(rules))))


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns, whatever their names."""
    judged = judge(documents.select("doc_id", "text", F.struct("*").alias("document")), labels)
    return judged.where("kept").select("document.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the base rules and the rules learned from the labels table.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed and kept. Null and empty texts have no words and fail. Without
    usable labels only the base rules decide.
    """
    judged = judge(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"),
                   spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judged.select("doc_id", *STATISTICS[:5], "base_failed", "kept")
