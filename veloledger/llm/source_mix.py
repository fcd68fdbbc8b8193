"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots. Slot ``i`` takes the point ``frac(i * g)``,
with ``g`` the golden ratio, and the source whose share of [0, 1) holds that
point; so every stretch of the mix, not only the whole, follows the weights.
The slots of a source are ranked, and its r-th slot takes the r-th of its
blocks: equal runs of words of the source's documents in a shuffled order,
starting over when the source is used up.

Sources, slots and documents meet only in joins on keys that are spread
evenly; no source, however large, is handled by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veloledger.llm.ranking import running_sum, uniform
from veloledger.llm.words import word_count
from veloledger.session import saved

GOLDEN = 0.6180339887498949
#: Words of a slot, about.
SLOT_WORDS = 64
#: Cells of [0, 1) by which points find their source.
CELLS = 4096
WEIGHTS = (5, 2, 1)
#: Most sources that a join sends to all tasks, so that a large source isn't handled by one.
MOST_SENT = 10_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has source (may be null) and size. Sources in code-point order,
    null last, get ``weights`` in turn and share ``share`` times all words.
    None gets over ``most`` times its own; what is over goes to the others by
    weight. Returns source, source_no, source_size, source_docs and target.

    The shares come out in closed form: ordered by own words per weight, the
    sources that reach their limit come first, and all others share the rest.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    fullest_first = Window.orderBy("_ratio", "source_no")
    earlier = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    later = fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    found = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
             .withColumn("source_no", F.row_number().over(in_order) - 1)
             .withColumn("_weight", F.get(cycle, F.col("source_no") % len(weights)))
             .withColumn("_limit", most * F.col("source_size"))
             .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
             .withColumn("_level", (share * F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
                         / F.sum("_weight").over(later))
             # The first source that its limit doesn't stop sets the level for itself and all after it;
             # the levels that later sources compute from too many limits are lower.
             .withColumn("_open", F.max(F.when(F.col("_level") < F.col("_ratio"), F.col("_level"))).over(everything)))
    return found.select("source", "source_no", "source_size", "source_docs",
                        F.least("_limit", F.coalesce(F.col("_open") * F.col("_weight"), F.col("_limit")))
                        .alias("target"))


def _with_few(rows: DataFrame) -> DataFrame:
    """``rows``, a row for each source, for a join: sent to all tasks unless there are very many sources."""
    return F.broadcast(rows) if rows.count() <= MOST_SENT else rows


def slot_schedule(targets: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """Slots of the mix: slot, source_no and rank (0, 1, ... within the source).

    A source with a target that gets no point has one slot after all others.
    """
    spark = targets.sparkSession
    up_to = Window.orderBy("source_no")
    shares = (targets.where("target > 0")
              .withColumn("_high", F.sum("target").over(up_to) / F.sum("target").over(Window.partitionBy()))
              .withColumn("_low", F.lag("_high", 1, 0.0).over(up_to)))
    cells = shares.select("source_no", "_low", "_high", F.explode(F.sequence(
        F.floor(F.col("_low") * CELLS), F.floor(F.col("_high") * CELLS))).alias("_cell"))
    total = targets.agg(F.sum("target")).first()[0] or 0
    slots = int(total // slot_words) + 1 if total else 0
    # Ranks are counted within runs of slots first, and the runs' counts are then added up.
    run = max(1, int(slots ** 0.5))
    points = (spark.range(slots).withColumnRenamed("id", "slot")
              .withColumn("_point", F.pmod((F.col("slot") + 0.5) * GOLDEN, F.lit(1.0)))
              .withColumn("_cell", F.floor(F.col("_point") * CELLS)))
    chosen = (points.join(cells, "_cell").where("_point >= _low and _point < _high")
              .select("slot", "source_no", F.floor(F.col("slot") / run).alias("_run")))
    before = Window.partitionBy("source_no").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (chosen.groupBy("source_no", "_run").agg(F.count("*").alias("_n"))
            .select("source_no", "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("source_no", "_run").orderBy("slot")
    ranked = (chosen.join(runs, ["source_no", "_run"])
              .select("slot", "source_no", (F.col("_before") + F.row_number().over(within) - 1).alias("rank")))
    missed = (shares.select("source_no").join(chosen.select("source_no").distinct(), "source_no", "left_anti")
              .select((F.col("source_no") + slots).cast("long").alias("slot"), "source_no",
                      F.lit(0).cast("long").alias("rank")))
    return ranked.unionByName(missed)


def mixed_slots(sizes: DataFrame, targets: DataFrame, slot_words: int = SLOT_WORDS, seed: int = 7) -> DataFrame:
    """What each slot of the mix holds: slot, row_id, pass, first_word and words.

    ``sizes`` has row_id (unique), doc_id, source and size. A document's words are
    numbered from 0; ``pass`` is 0 for the first use of its source, 1 for the next.
    """
    schedule = saved(slot_schedule(targets, slot_words), "mix-schedule")
    lengths = (schedule.groupBy("source_no").agg(F.count("*").alias("_slots"))
               .join(targets, "source_no")
               .select("source_no", F.floor("target").alias("_taken"),
                       F.greatest(F.ceil(F.floor("target") / F.col("_slots")), F.lit(1)).alias("_length")))
    lengths, targets = _with_few(lengths), _with_few(targets)
    numbered = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
                .select("row_id", "doc_id", "size", "source_no", "source_size", "source_docs")
                .withColumn("_position", uniform(F.col("doc_id"), F.col("size"), seed=seed)))
    stream = running_sum(numbered, "source_no", "_position", "source_docs", ["doc_id", "row_id"],
                         F.col("size"), "_start")
    passes = (stream.where("size > 0").join(lengths, "source_no")
              .withColumn("pass", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.floor(F.greatest(F.col("_taken") - 1, F.lit(0)) / F.col("source_size")))))
              .withColumn("_from", F.col("pass") * F.col("source_size") + F.col("_start"))
              .withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("_taken")))
              .where("_from < _to"))
    pieces = (passes.withColumn("rank", F.explode(F.sequence(
                  F.floor(F.col("_from") / F.col("_length")), F.floor((F.col("_to") - 1) / F.col("_length")))))
              .withColumn("_begin", F.greatest("_from", F.col("rank") * F.col("_length")))
              .withColumn("_end", F.least("_to", (F.col("rank") + 1) * F.col("_length"))))
    return (pieces.join(schedule, ["source_no", "rank"])
            .select("slot", "row_id", "pass", (F.col("_begin") - F.col("_from")).alias("first_word"),
                    (F.col("_end") - F.col("_begin")).alias("words")))


def _sized(documents: DataFrame) -> DataFrame:
    """row_id, source, size and doc_id of each document, saved so that texts are read once.

    Rows may repeat or lack doc_ids, so they get ids of their own."""
    return saved(documents.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", "source", word_count(F.col("text")).alias("size")),
        "mix-sizes")


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: for each, how many of its words the mix takes.

    Returns doc_id, size (words; 0 for null texts), source_size, target (of its
    source), taken (words, repeats counted; never over twice the size) and first_slot,
    the document's first place in the mix (null if it has none).
    Documents without words take part with 0. Each row of a repeated doc_id
    counts. An empty table gives an empty result.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sizes = _sized(documents)
    targets = saved(source_targets(sizes), "mix-targets")
    taken = mixed_slots(sizes, targets).groupBy("row_id").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return (sizes.join(_with_few(targets), sizes["source"].eqNullSafe(targets["source"]))
            .join(taken, "row_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot"))


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                  slot_words: int = SLOT_WORDS, seed: int = 7) -> DataFrame:
    """The mixed corpus, with the columns of ``documents`` (doc_id, source, text and others).

    A document comes once for each pass over its source that takes it, always
    with its whole text, so a source may go over its target by a part of one document.
    Each partition is an even sample of the mix in the order of its slots.
    Documents without words are left out, as the mix takes nothing of them.
    """
    rows = saved(documents.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("document")),
                 "mix-documents")
    sizes = saved(rows.select("row_id", "document.doc_id", "document.source",
                              word_count(F.col("document.text")).alias("size")), "mix-sizes")
    targets = saved(source_targets(sizes, weights), "mix-targets")
    used = mixed_slots(sizes, targets, slot_words, seed).groupBy("row_id", "pass").agg(F.min("slot").alias("first_slot"))
    return rows.join(used, "row_id").sortWithinPartitions("first_slot", "row_id", "pass").select("document.*")
