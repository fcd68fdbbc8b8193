"""Landing-zone health: quarantine, counts, gaps, latency and schema drift.

All of these read the four landing tables. Messages are judged by the same
rules as the ingest jobs (:func:`veloledger.operators.parse.message_reasons`).
Where a report counts each message once, copies are collapsed *after*
parsing on the compact parsed rows, never by shuffling raw bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veloledger.functions.timefn import local_date, minutes_between, seconds_between
from veloledger.operators.parse import GBFS_FEEDS, message_reasons, parse_feed
from veloledger.plans.bronze_sql import ny_date as _ny_date_sql
from veloledger.plans.bronze_sql import with_ctes
from veloledger.schemas import FEED_TABLES, WEATHER_INGESTED_KEYS
from veloledger.session import saved
from veloledger.sources.landing import read_all_landing, read_feed


def judged_messages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed row of the four feeds with ``source``, ``reason`` and ``units``.

    Each feed is read from its own landing table and judged by its ingest
    job's rules, one scan per table.
    """
    return message_reasons({feed: read_feed(spark, landing_dir, feed).withColumn("source", F.lit(table))
                            for feed, table in FEED_TABLES.items()})


def validate_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quarantine listing: one row per landed row that ingest must reject, with its reason."""
    return (judged_messages(spark, landing_dir).where(F.col("reason").isNotNull())
            .select("source", "response_id", "feed", "fetched_at", "landed_at",
                    "status_code", "reason"))


def quarantine_reason_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rejected messages per feed, reason and New York week, with the change from the week before.

    Every (feed, reason) that occurs has a row for each week of the landed span.
    """
    def week(ts):
        return F.date_sub(F.next_day(local_date(ts), "Mon"), 7)
    span = read_all_landing(spark, landing_dir, spread=False).agg(
        F.min(week("fetched_at")).alias("first"), F.max(week("fetched_at")).alias("last")).first()
    key = ["feed", "reason", "week_start"]
    rejected = (validate_landed_responses(spark, landing_dir)
                .groupBy("feed", "reason", week("fetched_at").alias("week_start"))
                .agg(F.count_distinct(F.struct("source", "response_id")).alias("messages")))
    weeks = F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"), F.expr("INTERVAL 7 DAYS"))
    # each count stands in its own week, and 0 in all the others
    filled = (rejected.withColumn("week", F.explode(weeks))
              .groupBy("feed", "reason", F.col("week").alias("week_start"))
              .agg(F.sum(F.when(F.col("week") == F.col("week_start"), F.col("messages")).otherwise(0)).alias("messages")))
    previous = F.lag("messages").over(Window.partitionBy("feed", "reason").orderBy("week_start"))
    return filled.withColumn("change", F.col("messages") - previous).select(*key, "messages", "change")


def load_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed and fetch: landed messages, rejected ones and bronze rows produced."""
    return (judged_messages(spark, landing_dir)
            .groupBy("feed", "fetched_at")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("reason").alias("rejected"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("rows_appended")))


def dedupe_landed_messages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per (source, response_id): first landing, its batch and the copy count.

    Only metadata columns are read (the body is pruned from the scan), and
    the aggregation combines copies map-side, so a message landed many times
    costs one partial row per task.
    """
    msgs = read_all_landing(spark, landing_dir, spread=False)
    first = F.min(F.struct("landed_at", "landing_batch"))
    return (msgs.groupBy("source", "response_id")
            .agg(F.min("feed").alias("feed"),
                 F.max("status_code").alias("status_code"),
                 F.min("fetched_at").alias("fetched_at"),
                 first.alias("_first"),
                 F.count(F.lit(1)).alias("copies"))
            .select("source", "response_id", "feed", "status_code", "fetched_at",
                    F.col("_first.landed_at").alias("first_landed_at"),
                    F.col("_first.landing_batch").alias("first_batch"), "copies"))


def message_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The deduplicated messages of all feeds, written as a table that later jobs read instead of the landing zone."""
    return saved(dedupe_landed_messages(spark, landing_dir), "messages")


def fetch_gaps(spark: SparkSession, landing_dir: str, max_gap_minutes: float = 15.0,
               poll_minutes: float = 10.0) -> DataFrame:
    """Holes in the 10-minute polling record of the status and weather feeds.

    A fetch counts when at least one of its landed messages is valid.
    Consecutive counted fetches more than ``max_gap_minutes`` apart are a gap.
    """
    frames = []
    for feed in ["station_status", "weather"]:
        parsed = parse_feed(read_feed(spark, landing_dir, feed), feed)
        frames.append(parsed.where(F.col("reason").isNull()).select("feed", "fetched_at"))
    fetches = frames[0].unionByName(frames[1]).distinct()
    # One short row a fetch: a plain window per feed reads the parsed messages once.
    seq = fetches.withColumn("prev", F.lag("fetched_at").over(Window.partitionBy("feed").orderBy("fetched_at")))
    gap = minutes_between(F.col("prev"), F.col("fetched_at"))
    return (seq.where(F.col("prev").isNotNull())
            .select("feed", F.col("prev").alias("gap_start"),
                    F.col("fetched_at").alias("gap_end"), gap.alias("gap_minutes"))
            .where(F.col("gap_minutes") > max_gap_minutes)
            .withColumn("missed_polls",
                        (F.round(F.col("gap_minutes") / poll_minutes) - 1).cast("int")))


def landing_latency_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per landing batch: messages delivered, distinct messages and lateness.

    Aggregated in two steps (per message within a batch, then per batch) so
    that a batch holding a large share of all rows, such as a flush after an
    outage, is spread over many tasks by its response ids.
    """
    msgs = read_all_landing(spark, landing_dir, spread=False)
    delay = seconds_between(F.col("fetched_at"), F.col("landed_at"))
    per_message = (msgs.groupBy("source", "landing_batch", "response_id")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.min("fetched_at").alias("min_f"), F.max("fetched_at").alias("max_f"),
                        F.max(delay).alias("max_d"),
                        F.count(F.when(delay > 3600, F.lit(1))).alias("late")))
    return (per_message.groupBy("source", "landing_batch")
            .agg(F.sum("n").cast("bigint").alias("messages"),
                 F.count(F.lit(1)).alias("distinct_messages"),
                 F.min("min_f").alias("min_fetched_at"),
                 F.max("max_f").alias("max_fetched_at"),
                 F.max("max_d").alias("max_delay_seconds"),
                 F.sum("late").cast("bigint").alias("late_messages")))


def response_error_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily count of distinct messages per feed and outcome ('ok' or the reject reason).

    Each (source, response_id) counts once, as its first-landed copy (ties by
    the smaller outcome), so the count is the same however often it landed.
    """
    judged = judged_messages(spark, landing_dir)
    outcome = F.coalesce(F.col("reason"), F.lit("ok"))
    first = F.min(F.struct("landed_at", outcome.alias("outcome"), "fetched_at", "feed"))
    distinct = judged.groupBy("source", "response_id").agg(first.alias("_m")).select("_m.*")
    return (distinct.groupBy("feed", local_date("fetched_at").alias("ny_date"), "outcome")
            .agg(F.count(F.lit(1)).alias("messages")))


def _unit_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """(feed, source, response_id, pos, field, fetched_at) for every key of every unit
    of every valid landed row (copies still included)."""
    frames = []
    for feed, table in FEED_TABLES.items():
        parsed = parse_feed(read_feed(spark, landing_dir, feed), feed, keep_variant=True)
        valid = parsed.where(F.col("reason").isNull())
        if feed == "weather":
            units = valid.select("feed", "response_id", "fetched_at", F.lit(0).alias("pos"),
                                 F.try_variant_get("_v", "$", "map<string,variant>").alias("u"))
            known = WEATHER_INGESTED_KEYS
        else:
            key, fields = GBFS_FEEDS[feed]
            arr = F.try_variant_get("_v", f"$.data.{key}", "array<map<string,variant>>")
            units = valid.select("feed", "response_id", "fetched_at", F.posexplode(arr).alias("pos", "u"))
            known = [name for name, _ in fields]
        keys = units.select("feed", F.lit(table).alias("source"), "response_id", "pos", "fetched_at",
                            F.explode(F.map_keys("u")).alias("field"))
        frames.append(keys.where(~F.col("field").isin(*known)))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def unknown_field_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Keys that valid payloads carry but the bronze schemas do not take.

    Units are records of the bike feeds and whole weather bodies; each
    distinct message counts once, however many times it landed.
    """
    keys = _unit_keys(spark, landing_dir).dropDuplicates(["source", "response_id", "pos", "field"])
    return (keys.groupBy("feed", "field")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")))


def _content_key(fields) -> F.Column:
    """Digest of a record's values, which is much smaller to shuffle than they are."""
    cols = []
    for name, kind in fields:
        c = F.col(name)
        if kind == "string_map":
            c = F.map_from_entries(F.array_sort(F.map_entries(c)))
        cols.append(c.alias(name))
    return F.unhex(F.md5(F.to_json(F.struct(*cols))))


def duplicate_station_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stations listed more than once within one snapshot of a bike feed.

    Landing copies are collapsed first on (message, position); then each
    (feed, fetched_at, station) counts its elements and distinct contents.
    """
    frames = []
    for feed in ["station_status", "station_information"]:
        _, fields = GBFS_FEEDS[feed]
        parsed = parse_feed(read_feed(spark, landing_dir, feed), feed)
        recs = parsed.select("feed", "response_id", "fetched_at",
                             F.posexplode("records").alias("pos", "r")).select(
            "feed", "response_id", "fetched_at", "pos", "r.*")
        frames.append(recs.select("feed", "response_id", "fetched_at", "pos", "station_id",
                                  _content_key(fields).alias("content")))
    elements = frames[0].unionByName(frames[1]).dropDuplicates(["feed", "response_id", "pos"])
    return (elements.groupBy("feed", "fetched_at", "station_id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.countDistinct("content").alias("distinct_versions"))
            .where(F.col("occurrences") > 1))


# --- reference SQL (DuckDB over the landing tables), used by the tests --------

_JUDGED = with_ctes("status_judged", "info_judged", "region_judged", "weather_judged") + """
, judged AS (
  SELECT source, response_id, feed, status_code, fetched_at, landed_at, landing_batch, reason,
         CASE WHEN reason IS NULL THEN json_array_length(body, '$.data.stations') ELSE 0 END AS units, body
  FROM status_judged
  UNION ALL SELECT source, response_id, feed, status_code, fetched_at, landed_at, landing_batch, reason,
         CASE WHEN reason IS NULL THEN json_array_length(body, '$.data.stations') ELSE 0 END, body FROM info_judged
  UNION ALL SELECT source, response_id, feed, status_code, fetched_at, landed_at, landing_batch, reason,
         CASE WHEN reason IS NULL THEN json_array_length(body, '$.data.regions') ELSE 0 END, body FROM region_judged
  UNION ALL SELECT source, response_id, feed, status_code, fetched_at, landed_at, landing_batch, reason,
         CASE WHEN reason IS NULL THEN 1 ELSE 0 END, body FROM weather_judged)
"""

_LANDED = """
WITH landed AS (
  SELECT 'status_pages' AS source, * FROM status_pages
  UNION ALL SELECT 'information_pages', * FROM information_pages
  UNION ALL SELECT 'region_responses', * FROM region_responses
  UNION ALL SELECT 'weather_responses', * FROM weather_responses)
"""

VALIDATE_LANDED_RESPONSES_SQL = _JUDGED + """
SELECT source, response_id, feed, fetched_at, landed_at, status_code, reason FROM judged WHERE reason IS NOT NULL"""

LOAD_COUNTS_SQL = _JUDGED + """
SELECT feed, fetched_at, count(*) AS messages, count(reason) AS rejected, CAST(sum(units) AS BIGINT) AS rows_appended
FROM judged GROUP BY feed, fetched_at"""

DEDUPE_LANDED_MESSAGES_SQL = _LANDED + """
SELECT source, response_id, any_value(feed) AS feed, max(status_code) AS status_code,
       min(fetched_at) AT TIME ZONE 'UTC' AS fetched_at, min(landed_at) AT TIME ZONE 'UTC' AS first_landed_at,
       arg_min(landing_batch, landed_at) AS first_batch, count(*) AS copies
FROM landed GROUP BY source, response_id"""

FETCH_GAPS_SQL = _JUDGED + """
, fetches AS (SELECT DISTINCT feed, fetched_at FROM judged
              WHERE reason IS NULL AND feed IN ('station_status', 'weather')),
  pairs AS (SELECT feed, lag(fetched_at) OVER (PARTITION BY feed ORDER BY fetched_at) AS gap_start,
                   fetched_at AS gap_end FROM fetches)
SELECT feed, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes,
       CAST(round((epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 / 10) - 1 AS INTEGER) AS missed_polls
FROM pairs WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 > 15"""

LANDING_LATENCY_REPORT_SQL = _LANDED + """
SELECT source, landing_batch, count(*) AS messages, count(DISTINCT response_id) AS distinct_messages,
       min(fetched_at) AT TIME ZONE 'UTC' AS min_fetched_at, max(fetched_at) AT TIME ZONE 'UTC' AS max_fetched_at,
       max((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0) AS max_delay_seconds,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(fetched_at)) > 3600000000) AS late_messages
FROM landed GROUP BY source, landing_batch"""

RESPONSE_ERROR_SUMMARY_SQL = _JUDGED + f"""
, distinct_messages AS (SELECT * FROM (
    SELECT source, response_id, feed, fetched_at, coalesce(reason, 'ok') AS outcome,
           row_number() OVER (PARTITION BY source, response_id
                              ORDER BY landed_at, coalesce(reason, 'ok'), fetched_at, feed) AS rn
    FROM judged) WHERE rn = 1)
SELECT feed, {_ny_date_sql('fetched_at')} AS ny_date, outcome, count(*) AS messages
FROM distinct_messages GROUP BY ALL"""

UNKNOWN_FIELD_INVENTORY_SQL = _JUDGED + """
, valid AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, response_id ORDER BY landed_at) AS rn
                           FROM judged WHERE reason IS NULL) WHERE rn = 1),
  units AS (
    SELECT feed, fetched_at, unnest(json_extract(body, '$.data.stations[*]')) AS u FROM valid
    WHERE feed IN ('station_status', 'station_information')
    UNION ALL SELECT feed, fetched_at, unnest(json_extract(body, '$.data.regions[*]')) FROM valid
    WHERE feed = 'system_regions'
    UNION ALL SELECT feed, fetched_at, CAST(body AS JSON) FROM valid WHERE feed = 'weather'),
  keyed AS (SELECT feed, fetched_at, unnest(json_keys(u)) AS field FROM units),
  known(feed, field) AS (VALUES """ + ", ".join(
    [f"('station_status', '{n}')" for n, _ in GBFS_FEEDS["station_status"][1]]
    + [f"('station_information', '{n}')" for n, _ in GBFS_FEEDS["station_information"][1]]
    + [f"('system_regions', '{n}')" for n, _ in GBFS_FEEDS["system_regions"][1]]
    + [f"('weather', '{n}')" for n in WEATHER_INGESTED_KEYS]) + """)
SELECT feed, field, count(*) AS units, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM keyed WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.feed = keyed.feed AND k.field = keyed.field)
GROUP BY feed, field"""

QUARANTINE_REASON_TREND_SQL = f"""
WITH landed AS (SELECT fetched_at FROM status_pages UNION ALL SELECT fetched_at FROM information_pages
                UNION ALL SELECT fetched_at FROM region_responses UNION ALL SELECT fetched_at FROM weather_responses),
  weeks AS (SELECT DISTINCT date_trunc('week', fetched_at AT TIME ZONE 'America/New_York')::DATE AS w FROM landed),
  all_weeks AS (SELECT CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS DATE) AS week_start FROM weeks),
  rejected AS (SELECT *, date_trunc('week', (fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York')::DATE AS w
               FROM ({VALIDATE_LANDED_RESPONSES_SQL})),
  counts AS (SELECT r.feed, r.reason, week_start,
                    count(DISTINCT (source, response_id)) FILTER (w = week_start) AS messages
             FROM rejected r CROSS JOIN all_weeks GROUP BY ALL)
SELECT *, messages - lag(messages) OVER (PARTITION BY feed, reason ORDER BY week_start) AS change FROM counts"""
