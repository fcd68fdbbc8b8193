"""Station status history and the availability reports built on it.

The bronze status table keeps every landed copy. The history collapses it to
one reading per (station, fetch): landing copies, redeliveries and records
repeated inside a page become one row. Where copies disagree, the reading
with the largest ``last_reported`` wins (NULL lowest); remaining ties are
broken by comparing the other columns in order, so the choice is the same
in every run, batch or stream.

The collapse brings the rows of a key together first and then sorts them once.
Collapsing them before the shuffle as well would sort all rows twice, although
few of them are copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veloledger.functions.timefn import hour_start, local_date, local_hour
from veloledger.operators.sequence import state_intervals, with_previous
from veloledger.plans.bronze_sql import ny_date as _ny_date_sql
from veloledger.plans.bronze_sql import ny_hour as _ny_hour_sql
from veloledger.plans.bronze_sql import with_ctes
from veloledger.plans.ingest import ingest_station_status
from veloledger.schemas import EXTRACTED_AT, STATUS_COLUMNS
from veloledger.session import checkpoint_root
from veloledger.sinks import tables

KEY = ["station_id", EXTRACTED_AT]
VALUE_COLUMNS = [c for c in STATUS_COLUMNS if c not in KEY]
# Tie order: last_reported first, then the other values in table order.
_TIE_ORDER = ["last_reported"] + [c for c in VALUE_COLUMNS if c != "last_reported"]


def status_history(rows: DataFrame, values: list[str] | None = None) -> DataFrame:
    """One reading per (station_id, _extracted_at) from bronze status rows.

    ``values`` names the value columns to keep (all by default). Columns that
    come after them in the tie order can't change them, so they aren't shuffled.
    """
    values = VALUE_COLUMNS if values is None else values
    compared = _TIE_ORDER[:1 + max(_TIE_ORDER.index(c) for c in values)]
    return (rows.select(*KEY, *compared).repartition(*KEY)
            .groupBy(*KEY).agg(F.max(F.struct(*compared)).alias("_best"))
            .select(*[F.col(c) if c in KEY else F.col(f"_best.{c}").alias(c)
                      for c in STATUS_COLUMNS if c in KEY or c in values]))


def station_status_history(spark: SparkSession, landing_dir: str, values: list[str] | None = None) -> DataFrame:
    """Deduplicated station status history over the whole landing table (of value columns, those in ``values``)."""
    return status_history(ingest_station_status(spark, landing_dir), values)


def materialized_history(spark: SparkSession, landing_dir: str, values: list[str] | None = None) -> DataFrame:
    """The status history computed once and checkpointed to the shared checkpoint folder.

    Reports that read the history more than once (sequences, as-of joins,
    bounds then rows) start from this, so bodies are parsed once per report
    and the lineage behind it is cut; it is the in-job stand-in for reading a
    written history table.
    """
    checkpoint_root(spark)
    return station_status_history(spark, landing_dir, values).checkpoint(eager=True)


def write_status_history(history: DataFrame, path: str, dates: list, fmt: str = "parquet") -> None:
    """Make ``history`` the whole content of the given New York dates in the stored history.

    Other dates stay, and reports read only the days they need
    (:func:`veloledger.sinks.tables.read_dates`). Rows are brought together by
    date first, large dates in several parts, so a date has few files.
    """
    dated = history.withColumn("ny_date", local_date(EXTRACTED_AT)).hint("rebalance", F.col("ny_date"))
    tables.replace_dates(dated, path, "ny_date", dates, fmt)


def latest_readings(rows: DataFrame) -> DataFrame:
    """Each station's reading with the greatest ``_extracted_at``, from bronze status rows.

    Copies of that reading are settled as in :func:`status_history`, so the whole history isn't needed.
    """
    latest = F.max(F.struct(EXTRACTED_AT, *_TIE_ORDER)).alias("_r")
    return (rows.groupBy("station_id").agg(latest)
            .select(*[F.col(c) if c == "station_id" else F.col(f"_r.{c}").alias(c) for c in STATUS_COLUMNS]))


def latest_station_status(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current state of every station that ever reported: its latest reading."""
    return latest_readings(ingest_station_status(spark, landing_dir))


def readings_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """Each station's latest reading at or before instant ``at``."""
    cols = ["num_bikes_available", "num_ebikes_available", "num_docks_available",
            "is_installed", "is_renting", "last_reported"]
    before = history.where(F.col(EXTRACTED_AT) <= F.lit(at))
    return (before.groupBy("station_id")
            .agg(F.max_by(F.struct(*cols), F.col(EXTRACTED_AT)).alias("_r"),
                 F.max(EXTRACTED_AT).alias(EXTRACTED_AT))
            .select("station_id", *[F.col(f"_r.{c}").alias(c) for c in cols], EXTRACTED_AT))


def status_as_of(spark: SparkSession, landing_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Status every station had reported at instant ``at``.

    Without ``at``, the midpoint of the fetched span is used (one aggregate
    value read to the driver).
    """
    history = materialized_history(spark, landing_dir)
    if at is None:
        bounds = history.agg(F.min(F.unix_micros(EXTRACTED_AT)).alias("lo"),
                             F.max(F.unix_micros(EXTRACTED_AT)).alias("hi")).first()
        mid = (bounds["lo"] + bounds["hi"]) // 2
        at = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=mid)
    return readings_as_of(history, at)


def status_changes(history: DataFrame) -> DataFrame:
    """Readings that differ from the same station's previous reading (NULL-safe)."""
    compared = [c for c in VALUE_COLUMNS]
    seq = with_previous(history, ["station_id"], EXTRACTED_AT, compared, out="prev")
    changed = F.lit(False)
    for c in compared:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"prev.{c}"))
    return seq.where(F.col("prev").isNull() | changed).select(*STATUS_COLUMNS)


def station_status_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Change feed: the first reading of each station and every reading that changed."""
    return status_changes(materialized_history(spark, landing_dir))


def snapshot_totals(history: DataFrame) -> DataFrame:
    """System-wide sums and counts per status snapshot."""
    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return (history.groupBy(EXTRACTED_AT)
            .agg(F.count(F.lit(1)).alias("stations"),
                 total("num_bikes_available").alias("bikes"),
                 total("num_ebikes_available").alias("ebikes"),
                 total("num_docks_available").alias("docks"),
                 total("num_bikes_disabled").alias("bikes_disabled"),
                 total("num_docks_disabled").alias("docks_disabled"),
                 F.count(F.when(F.col("is_renting") == 1, F.lit(1))).alias("stations_renting"),
                 F.count(F.when(F.col("num_bikes_available") == 0, F.lit(1))).alias("stations_empty"),
                 F.count(F.when(F.col("num_docks_available") == 0, F.lit(1))).alias("stations_full")))


def system_snapshot_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Totals of bikes, e-bikes and docks for every status snapshot."""
    return snapshot_totals(station_status_history(spark, landing_dir))


def hourly_availability(history: DataFrame) -> DataFrame:
    """Per station and clock hour: readings and bike/dock availability statistics."""
    return (history.groupBy("station_id", hour_start(EXTRACTED_AT).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("num_bikes_available").alias("avg_bikes"),
                 F.min("num_bikes_available").alias("min_bikes"),
                 F.max("num_bikes_available").alias("max_bikes"),
                 F.avg("num_docks_available").alias("avg_docks")))


def hourly_station_availability(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Average, least and most bikes and docks per station and clock hour."""
    return hourly_availability(station_status_history(spark, landing_dir))


def _pct(cond_col: str) -> F.Column:
    known = F.count(cond_col)
    zero = F.count(F.when(F.col(cond_col) == 0, F.lit(1)))
    return F.when(known > 0, F.lit(100.0) * zero / known)


def daily_station_availability(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per station and New York day: average availability and shares empty / full."""
    history = station_status_history(spark, landing_dir)
    return (history.groupBy("station_id", local_date(EXTRACTED_AT).alias("ny_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("num_bikes_available").alias("avg_bikes"),
                 F.avg("num_ebikes_available").alias("avg_ebikes"),
                 _pct("num_bikes_available").alias("pct_empty"),
                 _pct("num_docks_available").alias("pct_full")))


def station_hourly_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typical availability of each station by New York hour of day."""
    history = station_status_history(spark, landing_dir)
    bikes_known = F.count("num_bikes_available")
    empty = F.count(F.when(F.col("num_bikes_available") == 0, F.lit(1)))
    return (history.groupBy("station_id", local_hour(EXTRACTED_AT).alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("num_bikes_available").alias("avg_bikes"),
                 F.avg("num_docks_available").alias("avg_docks"),
                 F.when(bikes_known > 0, empty / bikes_known).alias("empty_share")))


def disabled_equipment_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per station and New York day: most bikes and docks out of service."""
    history = station_status_history(spark, landing_dir)
    disabled = (F.col("num_bikes_disabled") > 0) | (F.col("num_docks_disabled") > 0)
    return (history.groupBy("station_id", local_date(EXTRACTED_AT).alias("ny_date"))
            .agg(F.max("num_bikes_disabled").alias("max_bikes_disabled"),
                 F.max("num_docks_disabled").alias("max_docks_disabled"),
                 F.count(F.when(disabled, F.lit(1))).alias("readings_with_disabled")))


def peak_hour_by_station(spark: SparkSession, landing_dir: str) -> DataFrame:
    """For each station, the New York hour of day with the fewest bikes on average."""
    history = station_status_history(spark, landing_dir).where(F.col("num_bikes_available").isNotNull())
    per_hour = (history.groupBy("station_id", local_hour(EXTRACTED_AT).alias("local_hour"))
                .agg(F.avg("num_bikes_available").alias("avg_bikes")))
    return (per_hour.groupBy("station_id")
            .agg(F.min(F.struct("avg_bikes", "local_hour")).alias("_m"),
                 F.count(F.lit(1)).cast("int").alias("hours_seen"))
            .select("station_id", F.col("_m.local_hour").alias("scarcest_hour"),
                    F.col("_m.avg_bikes").alias("avg_bikes"), "hours_seen"))


def top_empty_stations(spark: SparkSession, landing_dir: str, top: int = 10) -> DataFrame:
    """For each New York day, the ``top`` stations most often found empty.

    Counts are aggregated first, so the ranking window sees one row per
    (day, station) with at least one empty reading.
    """
    history = station_status_history(spark, landing_dir)
    counts = (history.where(F.col("num_bikes_available") == 0)
              .groupBy(local_date(EXTRACTED_AT).alias("ny_date"), "station_id")
              .agg(F.count(F.lit(1)).alias("empty_readings")))
    w = Window.partitionBy("ny_date").orderBy(F.desc("empty_readings"),
                                              F.col("station_id").cast("binary"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("ny_date", F.col("rank").cast("int"), "station_id", "empty_readings"))


def stale_station_reports(spark: SparkSession, landing_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Readings of installed stations whose own last report is older than the threshold."""
    history = station_status_history(spark, landing_dir)
    staleness = F.unix_seconds(EXTRACTED_AT) - F.col("last_reported")
    return (history.where((F.col("is_installed") == 1) & F.col("last_reported").isNotNull())
            .select("station_id", EXTRACTED_AT, "last_reported", staleness.alias("staleness_seconds"))
            .where(F.col("staleness_seconds") > threshold_seconds))


def empty_station_intervals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Periods during which a station had no bike available."""
    history = station_status_history(spark, landing_dir).where(F.col("num_bikes_available").isNotNull())
    return state_intervals(history, "station_id", EXTRACTED_AT, F.col("num_bikes_available") == 0)


def full_station_intervals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Periods during which a station had no free dock."""
    history = station_status_history(spark, landing_dir).where(F.col("num_docks_available").isNotNull())
    return state_intervals(history, "station_id", EXTRACTED_AT, F.col("num_docks_available") == 0)


def outage_intervals(history: DataFrame) -> DataFrame:
    """Runs of readings not installed or not renting; ``last_out_at`` is a run's last such reading."""
    history = history.where(F.col("is_installed").isNotNull() | F.col("is_renting").isNotNull())
    out = (F.col("is_installed") == 0) | (F.col("is_renting") == 0)
    return state_intervals(history, "station_id", EXTRACTED_AT, out, greatest={
        "not_installed": F.coalesce(F.col("is_installed") == 0, F.lit(False)), "last_out_at": F.col(EXTRACTED_AT)})


def station_outage_intervals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Periods during which a station was not installed or not renting bikes."""
    return outage_intervals(station_status_history(spark, landing_dir)).drop("last_out_at")


def bike_changes(history: DataFrame) -> DataFrame:
    """Consecutive pairs of non-NULL bike counts per station: previous and current."""
    known = history.where(F.col("num_bikes_available").isNotNull())
    seq = with_previous(known, ["station_id"], EXTRACTED_AT, ["num_bikes_available"], out="prev")
    return (seq.where(F.col("prev").isNotNull())
            .withColumn("delta", F.col("num_bikes_available").cast("long") - F.col("prev.num_bikes_available")))


def station_daily_turnover(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimated bikes taken and returned per station and New York day."""
    pairs = bike_changes(materialized_history(spark, landing_dir, ["num_bikes_available"]))
    return (pairs.groupBy("station_id", local_date(EXTRACTED_AT).alias("ny_date"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.sum(F.greatest(F.col("delta"), F.lit(0))).cast("bigint").alias("arrivals"),
                 F.sum(F.greatest(-F.col("delta"), F.lit(0))).cast("bigint").alias("departures"))
            .withColumn("turnover", F.col("arrivals") + F.col("departures"))
            .select("station_id", "ny_date", "pairs", "arrivals", "departures", "turnover"))


def approx_distinct_stations_per_day(spark: SparkSession, landing_dir: str,
                                     relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per New York day (HyperLogLog++).

    The sketch is fixed-size per day and merges map-side, so the shuffle does
    not grow with the number of readings.
    """
    rows = ingest_station_status(spark, landing_dir)
    return (rows.groupBy(local_date(EXTRACTED_AT).alias("ny_date"))
            .agg(F.approx_count_distinct("station_id", rsd=relative_sd).cast("double").alias("approx_stations"),
                 F.count(F.lit(1)).alias("readings")))


def approx_availability_quantiles(spark: SparkSession, landing_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of available bikes per station.

    ``percentile_approx`` keeps a bounded quantile summary per station (rank
    error at most n / accuracy) and returns values that occur in the data.
    """
    history = station_status_history(spark, landing_dir).where(F.col("num_bikes_available").isNotNull())
    q = F.percentile_approx("num_bikes_available", [0.5, 0.9], accuracy)
    return (history.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("station_id", "readings", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def emptiness_events(history: DataFrame) -> DataFrame:
    """'became_empty' / 'refilled' events: readings whose emptiness differs from the previous one.

    A station's first reading gives 'became_empty' only if it is empty;
    readings with NULL bikes are ignored.
    """
    known = history.where(F.col("num_bikes_available").isNotNull()).withColumn(
        "_empty", F.col("num_bikes_available") == 0)
    seq = with_previous(known, ["station_id"], EXTRACTED_AT, ["_empty"], out="prev")
    prev_empty = F.coalesce(F.col("prev._empty"), F.lit(False))
    return (seq.where(F.col("_empty") != prev_empty)
            .select("station_id", F.col(EXTRACTED_AT).alias("event_at"),
                    F.when(F.col("_empty"), F.lit("became_empty")).otherwise(F.lit("refilled")).alias("event"),
                    "num_bikes_available"))


def hourly_availability_on_time(spark: SparkSession, landing_dir: str, close_after_hours: int = 3) -> DataFrame:
    """Hourly availability over readings that landed before their hour closed.

    A reading counts when the earliest landing of a message carrying it is
    before ``hour_start + close_after_hours``; this is what the streaming
    job emits for input processed in landing order.
    """
    from veloledger.operators.parse import parse_feed
    from veloledger.sources.landing import read_feed
    parsed = parse_feed(read_feed(spark, landing_dir, "station_status"), "station_status")
    names = [c for c in STATUS_COLUMNS if c != EXTRACTED_AT]
    rows = (parsed.select("landed_at", F.col("fetched_at").alias(EXTRACTED_AT), F.inline("records"))
            .select(*names, EXTRACTED_AT, "landed_at"))
    deadline = hour_start(EXTRACTED_AT) + F.expr(f"INTERVAL {close_after_hours} HOURS")
    return hourly_availability(status_history(rows.where(F.col("landed_at") < deadline).drop("landed_at")))


# --- reference SQL (DuckDB over the landing tables), used by the tests --------

_HIST = with_ctes("status_history")
_HOUR = "date_trunc('hour', _extracted_at)"

INGEST_STATION_STATUS_SQL = with_ctes("status_rows") + "SELECT * FROM status_rows"

STATION_STATUS_HISTORY_SQL = _HIST + "SELECT * FROM status_history"

LATEST_STATION_STATUS_SQL = _HIST + """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY _extracted_at DESC) AS rn
                            FROM status_history) WHERE rn = 1"""

STATUS_AS_OF_SQL = _HIST + """
, cut AS (SELECT make_timestamp((epoch_us(min(_extracted_at)) + epoch_us(max(_extracted_at))) // 2) AS t
          FROM status_history)
SELECT station_id, num_bikes_available, num_ebikes_available, num_docks_available, is_installed, is_renting,
       last_reported, _extracted_at
FROM (SELECT h.*, row_number() OVER (PARTITION BY station_id ORDER BY _extracted_at DESC) AS rn
      FROM status_history h, cut WHERE h._extracted_at <= cut.t) WHERE rn = 1"""

STATION_STATUS_CHANGES_SQL = _HIST + """
SELECT * EXCLUDE (rn, changed) FROM (
  SELECT *, row_number() OVER w AS rn,
    (num_bikes_available IS DISTINCT FROM lag(num_bikes_available) OVER w
     OR num_ebikes_available IS DISTINCT FROM lag(num_ebikes_available) OVER w
     OR num_bikes_disabled IS DISTINCT FROM lag(num_bikes_disabled) OVER w
     OR num_docks_available IS DISTINCT FROM lag(num_docks_available) OVER w
     OR num_docks_disabled IS DISTINCT FROM lag(num_docks_disabled) OVER w
     OR is_installed IS DISTINCT FROM lag(is_installed) OVER w
     OR is_renting IS DISTINCT FROM lag(is_renting) OVER w
     OR is_returning IS DISTINCT FROM lag(is_returning) OVER w
     OR last_reported IS DISTINCT FROM lag(last_reported) OVER w
     OR eightd_has_available_keys IS DISTINCT FROM lag(eightd_has_available_keys) OVER w
     OR legacy_id IS DISTINCT FROM lag(legacy_id) OVER w) AS changed
  FROM status_history WINDOW w AS (PARTITION BY station_id ORDER BY _extracted_at))
WHERE rn = 1 OR changed"""

SYSTEM_SNAPSHOT_TOTALS_SQL = _HIST + """
SELECT _extracted_at, count(*) AS stations,
       coalesce(sum(num_bikes_available), 0) AS bikes, coalesce(sum(num_ebikes_available), 0) AS ebikes,
       coalesce(sum(num_docks_available), 0) AS docks, coalesce(sum(num_bikes_disabled), 0) AS bikes_disabled,
       coalesce(sum(num_docks_disabled), 0) AS docks_disabled,
       count(*) FILTER (WHERE is_renting = 1) AS stations_renting,
       count(*) FILTER (WHERE num_bikes_available = 0) AS stations_empty,
       count(*) FILTER (WHERE num_docks_available = 0) AS stations_full
FROM status_history GROUP BY _extracted_at"""

HOURLY_STATION_AVAILABILITY_SQL = _HIST + f"""
SELECT station_id, {_HOUR} AS hour_start, count(*) AS readings, avg(num_bikes_available) AS avg_bikes,
       min(num_bikes_available) AS min_bikes, max(num_bikes_available) AS max_bikes,
       avg(num_docks_available) AS avg_docks
FROM status_history GROUP BY ALL"""

DAILY_STATION_AVAILABILITY_SQL = _HIST + f"""
SELECT station_id, {_ny_date_sql('_extracted_at')} AS ny_date, count(*) AS readings,
       avg(num_bikes_available) AS avg_bikes, avg(num_ebikes_available) AS avg_ebikes,
       100.0 * count(*) FILTER (WHERE num_bikes_available = 0) / nullif(count(num_bikes_available), 0) AS pct_empty,
       100.0 * count(*) FILTER (WHERE num_docks_available = 0) / nullif(count(num_docks_available), 0) AS pct_full
FROM status_history GROUP BY ALL"""

STATION_HOURLY_PROFILE_SQL = _HIST + f"""
SELECT station_id, {_ny_hour_sql('_extracted_at')} AS local_hour, count(*) AS readings,
       avg(num_bikes_available) AS avg_bikes, avg(num_docks_available) AS avg_docks,
       count(*) FILTER (WHERE num_bikes_available = 0) / nullif(count(num_bikes_available), 0) AS empty_share
FROM status_history GROUP BY ALL"""

DISABLED_EQUIPMENT_DAILY_SQL = _HIST + f"""
SELECT station_id, {_ny_date_sql('_extracted_at')} AS ny_date, max(num_bikes_disabled) AS max_bikes_disabled,
       max(num_docks_disabled) AS max_docks_disabled,
       count(*) FILTER (WHERE num_bikes_disabled > 0 OR num_docks_disabled > 0) AS readings_with_disabled
FROM status_history GROUP BY ALL"""

PEAK_HOUR_BY_STATION_SQL = _HIST + f"""
, per_hour AS (SELECT station_id, {_ny_hour_sql('_extracted_at')} AS local_hour, avg(num_bikes_available) AS avg_bikes
               FROM status_history WHERE num_bikes_available IS NOT NULL GROUP BY ALL)
SELECT station_id, local_hour AS scarcest_hour, avg_bikes, hours_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY avg_bikes, local_hour) AS rn,
         CAST(count(*) OVER (PARTITION BY station_id) AS INTEGER) AS hours_seen FROM per_hour) WHERE rn = 1"""

TOP_EMPTY_STATIONS_SQL = _HIST + f"""
, counts AS (SELECT {_ny_date_sql('_extracted_at')} AS ny_date, station_id, count(*) AS empty_readings
             FROM status_history WHERE num_bikes_available = 0 GROUP BY ALL)
SELECT ny_date, CAST(rank AS INTEGER) AS rank, station_id, empty_readings FROM (
  SELECT *, row_number() OVER (PARTITION BY ny_date ORDER BY empty_readings DESC, station_id) AS rank
  FROM counts) WHERE rank <= 10"""

STALE_STATION_REPORTS_SQL = _HIST + """
SELECT station_id, _extracted_at, last_reported, CAST(floor(epoch(_extracted_at)) AS BIGINT) - last_reported AS staleness_seconds
FROM status_history
WHERE is_installed = 1 AND last_reported IS NOT NULL AND CAST(floor(epoch(_extracted_at)) AS BIGINT) - last_reported > 3600"""


def _runs_sql(cond: str, known: str, extra: str = "") -> str:
    return _HIST + f"""
, seq AS (SELECT *, coalesce({cond}, false) AS st FROM status_history WHERE {known}),
  marked AS (SELECT *, st AND NOT coalesce(lag(st) OVER w, false) AS start,
                    NOT st AND coalesce(lag(st) OVER w, false) AS stop
             FROM seq WINDOW w AS (PARTITION BY station_id ORDER BY _extracted_at)),
  numbered AS (SELECT *, sum(CASE WHEN start THEN 1 ELSE 0 END) OVER (PARTITION BY station_id ORDER BY _extracted_at
                         ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT station_id, min(_extracted_at) FILTER (WHERE st) AS started_at, min(_extracted_at) FILTER (WHERE stop) AS ended_at,
       (epoch_us(min(_extracted_at) FILTER (WHERE stop)) - epoch_us(min(_extracted_at) FILTER (WHERE st))) / 60000000.0 AS minutes,
       count(*) FILTER (WHERE st) AS readings{extra}
FROM numbered WHERE st OR stop GROUP BY station_id, run HAVING count(*) FILTER (WHERE st) > 0"""


EMPTY_STATION_INTERVALS_SQL = _runs_sql("num_bikes_available = 0", "num_bikes_available IS NOT NULL")
FULL_STATION_INTERVALS_SQL = _runs_sql("num_docks_available = 0", "num_docks_available IS NOT NULL")
STATION_OUTAGE_INTERVALS_SQL = _runs_sql(
    "(is_installed = 0 OR is_renting = 0)", "(is_installed IS NOT NULL OR is_renting IS NOT NULL)",
    ", coalesce(bool_or(is_installed = 0) FILTER (WHERE st), false) AS not_installed")

STATION_DAILY_TURNOVER_SQL = _HIST + f"""
, pairs AS (SELECT station_id, _extracted_at,
                   num_bikes_available - lag(num_bikes_available) OVER (PARTITION BY station_id ORDER BY _extracted_at) AS d
            FROM status_history WHERE num_bikes_available IS NOT NULL)
SELECT station_id, {_ny_date_sql('_extracted_at')} AS ny_date, count(*) AS pairs,
       sum(greatest(d, 0)) AS arrivals, sum(greatest(-d, 0)) AS departures,
       sum(greatest(d, 0)) + sum(greatest(-d, 0)) AS turnover
FROM pairs WHERE d IS NOT NULL GROUP BY ALL"""
