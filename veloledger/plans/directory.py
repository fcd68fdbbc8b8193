"""Station directory, regions and station master-data reports.

Inputs are the bronze information and region rows. A snapshot is all valid
rows of one feed sharing one ``_extracted_at``. Information data is small by
nature (one listing per station per daily fetch), so per-station windows here
hold at most one row per snapshot; status-sized inputs (readings) are only
ever joined to it through equi-joins or the bucketed as-of join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veloledger.functions.geo import haversine_m
from veloledger.functions.timefn import hour_start, local_date, local_hour, minutes_between, ny_date_bounds
from veloledger.operators.asof import asof_join
from veloledger.plans.bronze_sql import ny_date as _ny_date_sql
from veloledger.plans.bronze_sql import with_ctes
from veloledger.plans.history import (STATION_OUTAGE_INTERVALS_SQL, materialized_history, outage_intervals,
                                      station_status_history)
from veloledger.plans.ingest import ingest_station_information, ingest_system_regions
from veloledger.schemas import EXTRACTED_AT
from veloledger.session import saved

DIRECTORY_COLUMNS = ["station_id", "name", "short_name", "lat", "lon", "capacity", "region_id",
                     "region_name", "station_type", "active", "listed_at"]
TRACKED = ["name", "short_name", "lat", "lon", "capacity", "region_id", "station_type"]
_LISTING = TRACKED + ["rental_methods"]


def latest_region_names(regions: DataFrame) -> DataFrame:
    """region_id -> name in the latest regions snapshot listing it."""
    return (regions.groupBy("region_id")
            .agg(F.max(F.struct(EXTRACTED_AT, "name")).alias("_m"))
            .select("region_id", F.col("_m.name").alias("region_name")))


def region_list(regions: DataFrame) -> DataFrame:
    """Regions ever listed with latest name, activity and first/last listing."""
    latest = regions.agg(F.max(EXTRACTED_AT).alias("_latest"))
    per_region = (regions.groupBy("region_id")
                  .agg(F.max(F.struct(EXTRACTED_AT, "name")).alias("_m"),
                       F.min(EXTRACTED_AT).alias("first_seen"),
                       F.max(EXTRACTED_AT).alias("last_seen")))
    return (per_region.join(F.broadcast(latest), F.col("last_seen") == F.col("_latest"), "left")
            .select("region_id", F.col("_m.name").alias("name"),
                    F.col("_latest").isNotNull().alias("active"), "first_seen", "last_seen"))


def current_regions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current list of regions: latest names and whether the feed still lists them."""
    return region_list(ingest_system_regions(spark, landing_dir))


def station_directory(info: DataFrame, regions: DataFrame, with_rental_methods: bool = False) -> DataFrame:
    """Current master data per station from the latest snapshot listing it."""
    per_station = (info.groupBy("station_id")
                   .agg(F.max(F.struct(EXTRACTED_AT, *_LISTING)).alias("_m"))
                   .select("station_id", *[F.col(f"_m.{c}").alias(c) for c in _LISTING],
                           F.col(f"_m.{EXTRACTED_AT}").alias("listed_at")))
    latest = info.agg(F.max(EXTRACTED_AT).alias("_latest"))
    with_active = (per_station.join(F.broadcast(latest), F.col("listed_at") == F.col("_latest"), "left")
                   .withColumn("active", F.col("_latest").isNotNull()))
    out = with_active.join(latest_region_names(regions), "region_id", "left")
    cols = DIRECTORY_COLUMNS + (["rental_methods"] if with_rental_methods else [])
    return out.select(*cols)


def current_station_directory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current station master data with each region's current name."""
    return station_directory(ingest_station_information(spark, landing_dir),
                             ingest_system_regions(spark, landing_dir))


def _listings(info: DataFrame) -> DataFrame:
    """One listing per (station, snapshot); identical repeats collapse."""
    return (info.groupBy("station_id", EXTRACTED_AT)
            .agg(F.max(F.struct(*TRACKED)).alias("_m"))
            .select("station_id", EXTRACTED_AT, *[F.col(f"_m.{c}").alias(c) for c in TRACKED]))


def information_history(info: DataFrame) -> DataFrame:
    """Versions of tracked station attributes with validity intervals (SCD type 2)."""
    listings = _listings(info)
    w = Window.partitionBy("station_id").orderBy(EXTRACTED_AT)
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = (listings.withColumn("_first", F.row_number().over(w) == 1)
              .withColumn("_changed", changed)
              .where(F.col("_first") | F.col("_changed")))
    wv = Window.partitionBy("station_id").orderBy(EXTRACTED_AT)
    return starts.select(
        "station_id", F.row_number().over(wv).cast("int").alias("version"), *TRACKED,
        F.col(EXTRACTED_AT).alias("valid_from"),
        F.lead(EXTRACTED_AT).over(wv).alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())


def merge_information_history(history: DataFrame | None, info: DataFrame) -> DataFrame:
    """The history with new snapshots merged in; a version they replace is closed.

    A stored version stands for the listing that started it. Snapshots have to
    come in time order, since the history no longer knows unchanged listings;
    one that was merged before changes nothing. For late snapshots, rebuild the
    history with :func:`information_history`.
    """
    columns = ["station_id", EXTRACTED_AT, *TRACKED]
    listings = info.select(columns)
    if history is not None:
        listings = history.withColumnRenamed("valid_from", EXTRACTED_AT).select(columns).unionByName(listings)
    return information_history(listings)


def station_information_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Slowly changing history of station attributes, one row per version."""
    return information_history(ingest_station_information(spark, landing_dir))


def station_lifecycle(spark: SparkSession, landing_dir: str) -> DataFrame:
    """First and last listing of each station and whether it opened or closed in the span."""
    info = ingest_station_information(spark, landing_dir)
    # one row per station is kept, so that the bounds don't parse the feed again
    per_station = saved(info.groupBy("station_id")
                        .agg(F.min(EXTRACTED_AT).alias("first_seen"), F.max(EXTRACTED_AT).alias("last_seen"),
                             F.countDistinct(EXTRACTED_AT).alias("snapshots")), "station-lifecycle")
    first, last = F.unix_micros("first_seen"), F.unix_micros("last_seen")
    bounds = per_station.agg(F.min(first).alias("lo"), F.max(last).alias("hi")).first()
    return per_station.select("*", (first > F.lit(bounds["lo"])).alias("is_new"),
                              (last < F.lit(bounds["hi"])).alias("is_removed"))


def station_moves(spark: SparkSession, landing_dir: str, min_metres: float = 50.0) -> DataFrame:
    """Stations whose published position moved more than ``min_metres`` between listings."""
    info = ingest_station_information(spark, landing_dir).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    listings = (info.groupBy("station_id", EXTRACTED_AT)
                .agg(F.max(F.struct("lat", "lon")).alias("_p"))
                .select("station_id", EXTRACTED_AT, "_p.lat", "_p.lon"))
    w = Window.partitionBy("station_id").orderBy(EXTRACTED_AT)
    pairs = listings.select("station_id", F.col(EXTRACTED_AT).alias("moved_at"),
                            F.lag("lat").over(w).alias("from_lat"), F.lag("lon").over(w).alias("from_lon"),
                            F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"))
    dist = haversine_m(F.col("from_lat"), F.col("from_lon"), F.col("to_lat"), F.col("to_lon"))
    return (pairs.where(F.col("from_lat").isNotNull()).withColumn("distance_m", dist)
            .where(F.col("distance_m") > min_metres))


# White space: ASCII white space, every Unicode separator (no-break space
# included), vertical tab and next line.
WHITE_SPACE = r"[\s\p{Z}\x{0B}\x{85}]"


def squash_spaces(c: Column) -> Column:
    """Trim and collapse every run of white space (Unicode included) to one space."""
    return F.regexp_replace(F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", ""), f"{WHITE_SPACE}+", " ")


def station_renames(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Name changes between consecutive listings of a station (spacing ignored)."""
    listings = _listings(ingest_station_information(spark, landing_dir))
    w = Window.partitionBy("station_id").orderBy(EXTRACTED_AT)
    pairs = listings.select("station_id", F.col(EXTRACTED_AT).alias("renamed_at"),
                            F.lag("name").over(w).alias("old_name"), F.col("name").alias("new_name"),
                            (F.row_number().over(w) > 1).alias("_has_prev"))
    differs = ~squash_spaces(F.col("old_name")).eqNullSafe(squash_spaces(F.col("new_name")))
    return pairs.where(F.col("_has_prev") & differs).select("station_id", "renamed_at", "old_name", "new_name")


@F.pandas_udf(T.StringType())
def nfkc_casefold(names):
    """Unicode NFKC form, case folding, and NFKC again, as folding may take characters apart."""
    from unicodedata import normalize
    return names.map(lambda s: None if s is None else normalize("NFKC", normalize("NFKC", s).casefold()))


def normalized_name(c: Column) -> Column:
    """Name key: NFKC, case folding, trimmed and single-spaced."""
    return squash_spaces(nfkc_casefold(c))


def station_name_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Groups of different stations whose names match once case, spacing and form are normalized."""
    directory = current_station_directory(spark, landing_dir).where(F.col("name").isNotNull())
    keyed = directory.select("station_id", normalized_name(F.col("name")).alias("normalized_name"))
    return (keyed.groupBy("normalized_name")
            .agg(F.countDistinct("station_id").alias("station_count"),
                 F.array_sort(F.collect_set("station_id")).alias("station_ids"))
            .where(F.col("station_count") >= 2))


def region_station_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Active stations and dock capacity per region of the current directory."""
    directory = current_station_directory(spark, landing_dir).where(F.col("active"))
    return (directory.groupBy("region_id")
            .agg(F.max("region_name").alias("region_name"),
                 F.count(F.lit(1)).alias("stations"),
                 F.coalesce(F.sum("capacity"), F.lit(0)).cast("bigint").alias("total_capacity"),
                 F.count(F.when(F.col("capacity").isNull(), F.lit(1))).alias("unknown_capacity")))


def rental_method_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How many directory stations accept each rental method."""
    directory = station_directory(ingest_station_information(spark, landing_dir),
                                  ingest_system_regions(spark, landing_dir), with_rental_methods=True)
    methods = directory.select("station_id", F.explode(F.array_distinct("rental_methods")).alias("rental_method"))
    return (methods.where(F.col("rental_method").isNotNull())
            .groupBy("rental_method").agg(F.count(F.lit(1)).alias("stations")))


def stations_without_region(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Directory stations whose region is missing or never published by the regions feed."""
    directory = current_station_directory(spark, landing_dir)
    known = ingest_system_regions(spark, landing_dir).select("region_id").distinct()
    unknown = directory.where(F.col("region_id").isNotNull()).join(known, "region_id", "left_anti")
    missing = directory.where(F.col("region_id").isNull())
    return (missing.select("station_id", "region_id", F.lit("missing").alias("problem"))
            .unionByName(unknown.select("station_id", "region_id", F.lit("unknown").alias("problem"))))


def orphan_status_stations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stations that report status but never appear in any valid information message."""
    per_station = (station_status_history(spark, landing_dir).groupBy("station_id")
                   .agg(F.min(EXTRACTED_AT).alias("first_seen"), F.max(EXTRACTED_AT).alias("last_seen"),
                        F.count(F.lit(1)).alias("readings")))
    listed = ingest_station_information(spark, landing_dir).select("station_id").distinct()
    return per_station.join(listed, "station_id", "left_anti")


def capacity_mismatch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Readings whose bikes plus docks differ from the station's capacity at that time.

    Capacity comes from the latest information snapshot at or before the
    reading; a station that this snapshot does not list has none. Snapshots
    are matched to fetch times, of which there are few, not to readings. If a
    snapshot gives a station several capacities, the greatest counts. Listings
    grow with stations and days, so they are joined by a shuffle: their small
    compressed pages make Spark expect a table that it could broadcast.
    """
    history = materialized_history(spark, landing_dir)
    listings = (ingest_station_information(spark, landing_dir)
                .groupBy("station_id", F.col(EXTRACTED_AT).alias("listed_at"))
                .agg(F.max("capacity").alias("capacity")).where(F.col("capacity").isNotNull()))
    snapshots = ingest_station_information(spark, landing_dir).select(F.col(EXTRACTED_AT).alias("listed_at")).distinct()
    current = (asof_join(history.select(EXTRACTED_AT).distinct(), snapshots, [], EXTRACTED_AT, "listed_at", [])
               .select(EXTRACTED_AT, F.col("match.listed_at").alias("listed_at")))
    parts = ["num_bikes_available", "num_bikes_disabled", "num_docks_available", "num_docks_disabled"]
    total = sum((F.col(c).cast("long") for c in parts[1:]), F.col(parts[0]).cast("long"))
    return (history.select("station_id", EXTRACTED_AT, total.alias("reported_total"))
            .join(current, EXTRACTED_AT).join(listings.hint("merge"), ["station_id", "listed_at"])
            .where(F.col("capacity") != F.col("reported_total"))
            .select("station_id", EXTRACTED_AT, "capacity", "reported_total",
                    (F.col("reported_total") - F.col("capacity")).alias("difference")))


def region_outage_minutes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Station-minutes out of service per region and New York day.

    Outages are split at New York midnight; an open one lasts to its last reading.
    """
    outages = outage_intervals(station_status_history(spark, landing_dir))
    until = F.coalesce("ended_at", "last_out_at")
    days = outages.select("station_id", "started_at", until.alias("until"),
                          F.explode(F.sequence(local_date("started_at"), local_date(until))).alias("ny_date"))
    midnight, next_midnight = ny_date_bounds(F.col("ny_date"))
    minutes = minutes_between(F.greatest("started_at", midnight), F.least("until", next_midnight))
    directory = current_station_directory(spark, landing_dir).select("station_id", "region_id", "region_name")
    return (days.withColumn("minutes", minutes).where(F.col("minutes") > 0)
            .join(directory, "station_id", "left").groupBy("region_id", "ny_date")
            .agg(F.max("region_name").alias("region_name"), F.count_distinct("station_id").alias("stations"),
                 F.sum("minutes").alias("outage_minutes"))
            .select("region_id", "region_name", "ny_date", "stations", "outage_minutes"))


def _readings_with_region(spark: SparkSession, landing_dir: str, values: list[str]) -> DataFrame:
    history = materialized_history(spark, landing_dir, values)
    directory = current_station_directory(spark, landing_dir).select("station_id", "region_id", "region_name")
    return history.join(directory, "station_id", "left")


def region_hourly_availability(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bikes and docks per region and hour, regions taken from the current directory."""
    readings = _readings_with_region(spark, landing_dir, ["num_bikes_available", "num_docks_available"])
    per_snapshot = (readings.groupBy("region_id", EXTRACTED_AT)
                    .agg(F.max("region_name").alias("region_name"),
                         F.coalesce(F.sum("num_bikes_available"), F.lit(0)).alias("bikes"),
                         F.coalesce(F.sum("num_docks_available"), F.lit(0)).alias("docks")))
    stations = (readings.groupBy("region_id", hour_start(EXTRACTED_AT).alias("hour_start"))
                .agg(F.countDistinct("station_id").alias("stations")))
    hourly = (per_snapshot.groupBy("region_id", hour_start(EXTRACTED_AT).alias("hour_start"))
              .agg(F.max("region_name").alias("region_name"), F.count(F.lit(1)).alias("snapshots"),
                   F.avg("bikes").alias("avg_bikes"), F.avg("docks").alias("avg_docks")))
    return (hourly.join(stations, [hourly.region_id.eqNullSafe(stations.region_id),
                                   hourly.hour_start == stations.hour_start])
            .select(hourly.region_id, "region_name", hourly.hour_start, "snapshots", "stations",
                    "avg_bikes", "avg_docks"))


def region_daily_kpis(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Daily service indicators per region: readings, empty/full shares, e-bike share."""
    readings = _readings_with_region(
        spark, landing_dir, ["num_bikes_available", "num_ebikes_available", "num_docks_available"])
    both = F.col("num_ebikes_available").isNotNull() & F.col("num_bikes_available").isNotNull()
    ebikes = F.sum(F.when(both, F.col("num_ebikes_available")))
    bikes = F.sum(F.when(both, F.col("num_bikes_available")))

    def pct(c):
        known = F.count(c)
        return F.when(known > 0, F.lit(100.0) * F.count(F.when(F.col(c) == 0, F.lit(1))) / known)
    return (readings.groupBy("region_id", local_date(EXTRACTED_AT).alias("ny_date"))
            .agg(F.max("region_name").alias("region_name"), F.count(F.lit(1)).alias("readings"),
                 F.countDistinct("station_id").alias("stations"),
                 pct("num_bikes_available").alias("pct_empty"), pct("num_docks_available").alias("pct_full"),
                 F.when(bikes != 0, ebikes / bikes).alias("ebike_share"))
            .select("region_id", "region_name", "ny_date", "readings", "stations", "pct_empty",
                    "pct_full", "ebike_share"))


def station_rebalancing_needs(spark: SparkSession, landing_dir: str, low_share: float = 0.2,
                              high_share: float = 0.8) -> DataFrame:
    """Bikes to bring to or take from each active station, by New York hour of day.

    Compares the station's typical bike count in each local hour (average of
    non-NULL readings) with a target band of ``low_share`` to ``high_share``
    of its current capacity: ``bikes_to_add`` lifts the average to the lower
    bound (rounded up), ``bikes_to_remove`` brings it down to the upper bound
    (rounded down). Stations without a known capacity are left out.
    """
    readings = station_status_history(spark, landing_dir).where(F.col("num_bikes_available").isNotNull())
    profile = (readings.groupBy("station_id", local_hour(EXTRACTED_AT).alias("local_hour"))
               .agg(F.avg("num_bikes_available").alias("avg_bikes")))
    stations = (current_station_directory(spark, landing_dir)
                .where(F.col("active") & F.col("capacity").isNotNull() & (F.col("capacity") > 0))
                .select("station_id", "region_id", "capacity"))
    low = F.ceil(F.col("capacity") * low_share)
    high = F.floor(F.col("capacity") * high_share)
    return (profile.join(stations, "station_id")
            .select("station_id", "region_id", "local_hour", "capacity", "avg_bikes",
                    F.greatest(F.lit(0), F.ceil(low - F.col("avg_bikes"))).cast("int").alias("bikes_to_add"),
                    F.greatest(F.lit(0), F.ceil(F.col("avg_bikes") - high)).cast("int").alias("bikes_to_remove")))


# --- reference SQL (DuckDB over the landing tables), used by the tests --------

_DIR = with_ctes("directory")
_DIRECTORY_SELECT = ", ".join(DIRECTORY_COLUMNS)
_SQL_WS = "[\\s\\pZ\\x{0B}\\x{85}]"


def _squash_sql(c: str) -> str:
    return (f"regexp_replace(regexp_replace({c}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), "
            f"'{_SQL_WS}+', ' ', 'g')")


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))")


CURRENT_REGIONS_SQL = with_ctes("region_rows") + """
SELECT region_id, name, last_seen = (SELECT max(_extracted_at) FROM region_rows) AS active, first_seen, last_seen FROM (
  SELECT region_id, name, row_number() OVER (PARTITION BY region_id ORDER BY _extracted_at DESC, name DESC NULLS LAST) AS rn,
         min(_extracted_at) OVER (PARTITION BY region_id) AS first_seen,
         max(_extracted_at) OVER (PARTITION BY region_id) AS last_seen
  FROM region_rows) WHERE rn = 1"""

CURRENT_STATION_DIRECTORY_SQL = _DIR + f"SELECT {_DIRECTORY_SELECT} FROM directory"

_LISTINGS = """
, listings AS (SELECT * EXCLUDE (rn) FROM (
    SELECT station_id, _extracted_at, name, short_name, lat, lon, capacity, region_id, station_type,
           row_number() OVER (PARTITION BY station_id, _extracted_at ORDER BY name DESC NULLS LAST,
             short_name DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST, capacity DESC NULLS LAST,
             region_id DESC NULLS LAST, station_type DESC NULLS LAST) AS rn
    FROM info_rows) WHERE rn = 1)
"""

STATION_INFORMATION_HISTORY_SQL = with_ctes("info_rows") + _LISTINGS + """
, marked AS (SELECT *, row_number() OVER w = 1
      OR name IS DISTINCT FROM lag(name) OVER w OR short_name IS DISTINCT FROM lag(short_name) OVER w
      OR lat IS DISTINCT FROM lag(lat) OVER w OR lon IS DISTINCT FROM lag(lon) OVER w
      OR capacity IS DISTINCT FROM lag(capacity) OVER w OR region_id IS DISTINCT FROM lag(region_id) OVER w
      OR station_type IS DISTINCT FROM lag(station_type) OVER w AS starts
    FROM listings WINDOW w AS (PARTITION BY station_id ORDER BY _extracted_at))
SELECT station_id, CAST(row_number() OVER v AS INTEGER) AS version, name, short_name, lat, lon, capacity, region_id,
       station_type, _extracted_at AS valid_from, lead(_extracted_at) OVER v AS valid_to,
       lead(_extracted_at) OVER v IS NULL AS is_current
FROM marked WHERE starts WINDOW v AS (PARTITION BY station_id ORDER BY _extracted_at)"""

STATION_LIFECYCLE_SQL = with_ctes("info_rows") + """
SELECT station_id, min(_extracted_at) AS first_seen, max(_extracted_at) AS last_seen,
       count(DISTINCT _extracted_at) AS snapshots,
       min(_extracted_at) > (SELECT min(_extracted_at) FROM info_rows) AS is_new,
       max(_extracted_at) < (SELECT max(_extracted_at) FROM info_rows) AS is_removed
FROM info_rows GROUP BY station_id"""

STATION_MOVES_SQL = with_ctes("info_rows") + f"""
, listings AS (SELECT station_id, _extracted_at, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, _extracted_at ORDER BY lat DESC, lon DESC) AS rn
    FROM info_rows WHERE lat IS NOT NULL AND lon IS NOT NULL) WHERE rn = 1),
  pairs AS (SELECT station_id, _extracted_at AS moved_at, lag(lat) OVER w AS from_lat, lag(lon) OVER w AS from_lon,
                   lat AS to_lat, lon AS to_lon
            FROM listings WINDOW w AS (PARTITION BY station_id ORDER BY _extracted_at))
SELECT *, {_haversine_sql('from_lat', 'from_lon', 'to_lat', 'to_lon')} AS distance_m FROM pairs
WHERE from_lat IS NOT NULL AND {_haversine_sql('from_lat', 'from_lon', 'to_lat', 'to_lon')} > 50"""

STATION_RENAMES_SQL = with_ctes("info_rows") + _LISTINGS + f"""
, pairs AS (SELECT station_id, _extracted_at AS renamed_at, lag(name) OVER w AS old_name, name AS new_name,
                   row_number() OVER w > 1 AS has_prev
            FROM listings WINDOW w AS (PARTITION BY station_id ORDER BY _extracted_at))
SELECT station_id, renamed_at, old_name, new_name FROM pairs
WHERE has_prev AND {_squash_sql('old_name')} IS DISTINCT FROM {_squash_sql('new_name')}"""

REGION_STATION_SUMMARY_SQL = _DIR + """
SELECT region_id, max(region_name) AS region_name, count(*) AS stations, coalesce(sum(capacity), 0) AS total_capacity,
       count(*) FILTER (WHERE capacity IS NULL) AS unknown_capacity
FROM directory WHERE active GROUP BY region_id"""

RENTAL_METHOD_COUNTS_SQL = _DIR + """
SELECT rental_method, count(*) AS stations FROM (
  SELECT station_id, unnest(list_distinct(rental_methods)) AS rental_method FROM directory)
WHERE rental_method IS NOT NULL GROUP BY rental_method"""

STATIONS_WITHOUT_REGION_SQL = _DIR + """
SELECT station_id, region_id, CASE WHEN region_id IS NULL THEN 'missing' ELSE 'unknown' END AS problem
FROM directory WHERE region_id IS NULL OR region_id NOT IN (SELECT region_id FROM region_rows)"""

ORPHAN_STATUS_STATIONS_SQL = with_ctes("status_history", "info_rows") + """
SELECT station_id, min(_extracted_at) AS first_seen, max(_extracted_at) AS last_seen, count(*) AS readings
FROM status_history WHERE station_id NOT IN (SELECT station_id FROM info_rows) GROUP BY station_id"""

CAPACITY_MISMATCH_SQL = with_ctes("status_history", "info_rows") + """
, listings AS (SELECT station_id, _extracted_at AS listed_at, max(capacity) AS capacity FROM info_rows GROUP BY ALL),
  snapshots AS (SELECT DISTINCT listed_at FROM listings),
  readings AS (SELECT h.station_id, h._extracted_at, s.listed_at,
                      h.num_bikes_available::BIGINT + h.num_bikes_disabled + h.num_docks_available
                        + h.num_docks_disabled AS reported_total
               FROM status_history h ASOF JOIN snapshots s ON h._extracted_at >= s.listed_at)
SELECT station_id, _extracted_at, capacity, reported_total, reported_total - capacity AS difference
FROM readings JOIN listings USING (station_id, listed_at) WHERE capacity <> reported_total"""

REGION_OUTAGE_MINUTES_SQL = with_ctes("status_history", "directory") + f"""
, last_readings AS (SELECT station_id, max(_extracted_at) AS last_at FROM status_history
                    WHERE is_installed IS NOT NULL OR is_renting IS NOT NULL GROUP BY station_id),
  outages AS (SELECT station_id, started_at, coalesce(ended_at, last_at) AS until
              FROM ({STATION_OUTAGE_INTERVALS_SQL}) JOIN last_readings USING (station_id)),
  days AS (SELECT *, CAST(unnest(generate_series({_ny_date_sql("started_at")}, {_ny_date_sql("until")},
                                                 INTERVAL 1 DAY)) AS DATE) AS ny_date FROM outages),
  bounds AS (SELECT *, (ny_date::TIMESTAMP AT TIME ZONE 'America/New_York') AT TIME ZONE 'UTC' AS midnight,
                    ((ny_date + 1)::TIMESTAMP AT TIME ZONE 'America/New_York') AT TIME ZONE 'UTC' AS next_midnight
             FROM days),
  parts AS (SELECT station_id, ny_date, epoch_us(least(until, next_midnight)) / 6e7
                   - epoch_us(greatest(started_at, midnight)) / 6e7 AS minutes FROM bounds)
SELECT region_id, max(region_name) AS region_name, ny_date, count(DISTINCT station_id) AS stations,
       sum(minutes) AS outage_minutes
FROM parts LEFT JOIN directory USING (station_id) WHERE minutes > 0 GROUP BY region_id, ny_date"""

_WITH_REGION = with_ctes("status_history", "directory") + """
, readings AS (SELECT h.*, d.region_id, d.region_name FROM status_history h
               LEFT JOIN directory d USING (station_id))
"""

REGION_HOURLY_AVAILABILITY_SQL = _WITH_REGION + """
, snaps AS (SELECT region_id, _extracted_at, max(region_name) AS region_name,
                   coalesce(sum(num_bikes_available), 0) AS bikes, coalesce(sum(num_docks_available), 0) AS docks
            FROM readings GROUP BY region_id, _extracted_at),
  hourly AS (SELECT region_id, date_trunc('hour', _extracted_at) AS hour_start, max(region_name) AS region_name,
                    count(*) AS snapshots, avg(bikes) AS avg_bikes, avg(docks) AS avg_docks
             FROM snaps GROUP BY ALL),
  st AS (SELECT region_id, date_trunc('hour', _extracted_at) AS hour_start, count(DISTINCT station_id) AS stations
         FROM readings GROUP BY ALL)
SELECT h.region_id, h.region_name, h.hour_start, h.snapshots, s.stations, h.avg_bikes, h.avg_docks
FROM hourly h JOIN st s ON h.region_id IS NOT DISTINCT FROM s.region_id AND h.hour_start = s.hour_start"""

REGION_DAILY_KPIS_SQL = _WITH_REGION + f"""
SELECT region_id, max(region_name) AS region_name, {_ny_date_sql('_extracted_at')} AS ny_date, count(*) AS readings,
       count(DISTINCT station_id) AS stations,
       100.0 * count(*) FILTER (WHERE num_bikes_available = 0) / nullif(count(num_bikes_available), 0) AS pct_empty,
       100.0 * count(*) FILTER (WHERE num_docks_available = 0) / nullif(count(num_docks_available), 0) AS pct_full,
       sum(num_ebikes_available) FILTER (WHERE num_ebikes_available IS NOT NULL AND num_bikes_available IS NOT NULL)
         / nullif(sum(num_bikes_available) FILTER (WHERE num_ebikes_available IS NOT NULL
                                                     AND num_bikes_available IS NOT NULL), 0) AS ebike_share
FROM readings GROUP BY region_id, {_ny_date_sql('_extracted_at')}"""

STATION_REBALANCING_NEEDS_SQL = with_ctes("status_history", "directory") + """
, profile AS (SELECT station_id, CAST(hour((_extracted_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') AS INTEGER)
                     AS local_hour, avg(num_bikes_available) AS avg_bikes
              FROM status_history WHERE num_bikes_available IS NOT NULL GROUP BY ALL)
SELECT p.station_id, d.region_id, p.local_hour, d.capacity, p.avg_bikes,
       CAST(greatest(0, ceil(ceil(d.capacity * 0.2) - p.avg_bikes)) AS INTEGER) AS bikes_to_add,
       CAST(greatest(0, ceil(p.avg_bikes - floor(d.capacity * 0.8))) AS INTEGER) AS bikes_to_remove
FROM profile p JOIN directory d USING (station_id) WHERE d.active AND d.capacity > 0"""
