"""Reference SQL (DuckDB) for the bronze rows, used to test the Spark jobs.

These statements restate the message rules in plain SQL over the landing
tables (registered as views under their table names): JSON types come from
``json_type``, records from the ``[*]`` path. Timestamps are returned as UTC
wall-clock values without a zone, as Spark shows them in a UTC session.
Each query's reference SQL sits beside its Spark code and starts from the
common table expressions built here.
"""

from __future__ import annotations

from veloledger.schemas import (INFORMATION_FIELDS, REGION_FIELDS, STATUS_COLUMNS, STATUS_FIELDS,
                                WEATHER_FIELDS)

INT_RANGE = "BETWEEN -2147483648 AND 2147483647"
_INTS = "('UBIGINT', 'BIGINT')"


def ny_date(ts: str) -> str:
    """SQL: New York calendar date of a UTC wall-clock timestamp."""
    return f"CAST(({ts} AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York' AS DATE)"


def ny_hour(ts: str) -> str:
    """SQL: New York hour of day of a UTC wall-clock timestamp."""
    return f"CAST(hour(({ts} AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York') AS INTEGER)"


def _fits(x: str, path: str, kind: str) -> str:
    t = f"json_type({x}, '{path}')"
    v = f"json_extract({x}, '{path}')"
    if kind == "int":
        ok = f"({t} IN {_INTS} AND TRY_CAST({v} AS HUGEINT) {INT_RANGE})"
    elif kind == "bigint":
        ok = f"({t} IN {_INTS} AND TRY_CAST({v} AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807)"
    elif kind == "double":
        ok = f"({t} IN ('UBIGINT', 'BIGINT', 'DOUBLE'))"
    elif kind == "string":
        ok = f"({t} = 'VARCHAR')"
    elif kind == "boolean":
        ok = f"({t} = 'BOOLEAN')"
    elif kind == "string_array":
        ok = (f"({t} = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract({x}, '{path}[*]'), "
              f"lambda y: json_type(y) IN ('VARCHAR', 'NULL'))), true))")
    elif kind == "service_array":
        ok = (f"({t} = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract({x}, '{path}[*]'), "
              f"lambda y: json_type(y) IN ('VARCHAR', 'NULL', 'OBJECT'))), true))")
    elif kind == "string_map":
        ok = (f"({t} = 'OBJECT' AND coalesce(list_bool_and(list_transform(json_extract({x}, '{path}.*'), "
              f"lambda y: json_type(y) IN ('VARCHAR', 'NULL'))), true))")
    else:
        raise ValueError(kind)
    return f"(coalesce({t}, 'NULL') = 'NULL' OR {ok})"


def _value(x: str, path: str, kind: str) -> str:
    v = f"json_extract({x}, '{path}')"
    if kind == "int":
        return f"CAST({v} AS INTEGER)"
    if kind == "bigint":
        return f"CAST({v} AS BIGINT)"
    if kind == "double":
        return f"CAST({v} AS DOUBLE)"
    if kind == "boolean":
        return f"CAST({v} AS BOOLEAN)"
    if kind == "string":
        return f"json_extract_string({x}, '{path}')"
    if kind == "string_array":
        return f"CAST({v} AS VARCHAR[])"
    if kind == "string_map":
        return f"CAST({v} AS MAP(VARCHAR, VARCHAR))"
    if kind == "service_array":
        return (f"list_transform(json_extract({x}, '{path}[*]'), lambda y: CASE json_type(y) WHEN 'NULL' THEN NULL "
                f"WHEN 'VARCHAR' THEN json_extract_string(y, '$') ELSE CAST(y AS VARCHAR) END)")
    raise ValueError(kind)


def _transport(feed: str) -> str:
    return ("CASE WHEN status_code IS NULL THEN 'no_response' "
            "WHEN status_code NOT BETWEEN 200 AND 299 THEN 'http_error' "
            "WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json' "
            "WHEN json_type(body) <> 'OBJECT' THEN 'bad_json' ")


def gbfs_judged(table: str, feed: str, key: str, fields) -> str:
    """SELECT of every landed row of a bike feed with its reason (NULL when valid)."""
    id_name = fields[0][0]
    path = f"$.data.{key}"
    fits = " AND ".join(_fits("e", f"$.{name}", kind) for name, kind in fields)
    return f"""
SELECT *, {_transport(feed)}
    WHEN coalesce(json_type(body, '{path}'), '') <> 'ARRAY' THEN 'missing_envelope'
    WHEN NOT coalesce(list_bool_and(list_transform(json_extract(body, '{path}[*]'),
         lambda e: json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.{id_name}'), 'NULL') <> 'NULL')), true)
         THEN 'null_id'
    WHEN NOT coalesce(list_bool_and(list_transform(json_extract(body, '{path}[*]'), lambda e: {fits})), true)
         THEN 'bad_type'
    END AS reason
FROM (SELECT response_id, feed, status_code, body, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
             landed_at AT TIME ZONE 'UTC' AS landed_at, landing_batch, '{table}' AS source
      FROM {table} WHERE feed = '{feed}')"""


def gbfs_rows(judged_cte: str, key: str, fields) -> str:
    """SELECT of bronze rows from a judged CTE of a bike feed."""
    cols = ", ".join(f"{_value('e', f'$.{name}', kind)} AS {name}" for name, kind in fields)
    return f"""
SELECT {cols}, fetched_at AS _extracted_at
FROM (SELECT fetched_at, unnest(json_extract(body, '$.data.{key}[*]')) AS e
      FROM {judged_cte} WHERE reason IS NULL)"""


def weather_judged() -> str:
    """SELECT of every landed weather row with its reason and typed values."""
    missing = " OR ".join(f"json_type(body, '{path}') IS NULL"
                          for _, path, _, required in WEATHER_FIELDS if required)
    fits = " AND ".join(_fits("body", _duck_path(path), kind) for _, path, kind, _ in WEATHER_FIELDS)
    return f"""
SELECT *, {_transport('weather')}
    WHEN {missing.replace('["1h"]', '."1h"')} THEN 'missing_field'
    WHEN NOT ({fits}) THEN 'bad_type'
    END AS reason
FROM (SELECT response_id, feed, status_code, body, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
             landed_at AT TIME ZONE 'UTC' AS landed_at, landing_batch, 'weather_responses' AS source
      FROM weather_responses WHERE feed = 'weather')"""


def _duck_path(path: str) -> str:
    return path.replace('["1h"]', '."1h"')


def weather_rows(judged_cte: str) -> str:
    cols = ", ".join(f"{_value('body', _duck_path(path), kind)} AS {name}" for name, path, kind, _ in WEATHER_FIELDS)
    return f"SELECT {cols}, fetched_at AS _extracted_at FROM {judged_cte} WHERE reason IS NULL"


_TIE = ["last_reported"] + [c for c in STATUS_COLUMNS if c not in ("station_id", "_extracted_at", "last_reported")]

# Common table expressions by name, in dependency order.
CTES = {
    "status_judged": gbfs_judged("status_pages", "station_status", "stations", STATUS_FIELDS),
    "status_rows": gbfs_rows("status_judged", "stations", STATUS_FIELDS),
    "info_judged": gbfs_judged("information_pages", "station_information", "stations", INFORMATION_FIELDS),
    "info_rows": gbfs_rows("info_judged", "stations", INFORMATION_FIELDS),
    "region_judged": gbfs_judged("region_responses", "system_regions", "regions", REGION_FIELDS),
    "region_rows": gbfs_rows("region_judged", "regions", REGION_FIELDS),
    "weather_judged": weather_judged(),
    "weather_rows": weather_rows("weather_judged"),
    "status_history": f"""
SELECT {', '.join(STATUS_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, _extracted_at
        ORDER BY {', '.join(c + ' DESC NULLS LAST' for c in _TIE)}) AS rn
  FROM status_rows) WHERE rn = 1""",
    "observations": """
SELECT to_timestamp(dt) AT TIME ZONE 'UTC' AS observed_at, temp, feels_like, humidity, pressure, wind_speed,
       wind_deg, rain_1h, visibility, clouds_pct, weather_main, weather_description,
       _extracted_at AS first_fetched_at, fetches
FROM (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY _extracted_at) AS rn,
             count(*) OVER (PARTITION BY dt) AS fetches
      FROM weather_rows WHERE dt IS NOT NULL) WHERE rn = 1""",
    "directory": """
SELECT s.station_id, s.name, s.short_name, s.lat, s.lon, s.capacity, s.region_id, r.region_name,
       s.station_type, s._extracted_at = (SELECT max(_extracted_at) FROM info_rows) AS active,
       s._extracted_at AS listed_at, s.rental_methods
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY _extracted_at DESC) AS rn FROM info_rows) s
LEFT JOIN (SELECT region_id, name AS region_name FROM (
             SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY _extracted_at DESC) AS rn
             FROM region_rows) WHERE rn = 1) r ON s.region_id = r.region_id
WHERE s.rn = 1""",
}

_DEPENDS = {
    "status_rows": ["status_judged"], "info_rows": ["info_judged"], "region_rows": ["region_judged"],
    "weather_rows": ["weather_judged"], "status_history": ["status_rows"], "observations": ["weather_rows"],
    "directory": ["info_rows", "region_rows"],
}


def with_ctes(*names: str) -> str:
    """A WITH clause holding the named common table expressions and what they need."""
    order: list[str] = []

    def add(name):
        for dep in _DEPENDS.get(name, []):
            add(dep)
        if name not in order:
            order.append(name)
    for name in names:
        add(name)
    return "WITH " + ",\n".join(f"{n} AS ({CTES[n]})" for n in order) + "\n"
