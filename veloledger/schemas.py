"""Declared schemas: the landing table and the four bronze tables.

Column order is part of each bronze table's contract; every field list below
is written in table order. A field kind names the JSON value it accepts:

* ``int`` / ``bigint``: a JSON integer literal in range (no fraction, no
  boolean);
* ``double``: any JSON number (whole numbers included);
* ``string`` / ``boolean``: a JSON string / ``true`` or ``false``;
* ``string_array``: an array of strings;
* ``service_array``: an array of strings or objects (objects kept as compact
  JSON text);
* ``string_map``: an object whose values are strings.

A JSON ``null`` fits every kind and gives SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

LANDING_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("landing_batch", T.StringType()),
])

LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

KIND_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "string_array": T.ArrayType(T.StringType()),
    "service_array": T.ArrayType(T.StringType()),
    "string_map": T.MapType(T.StringType(), T.StringType()),
}

# Station status record fields, in bronze column order.
STATUS_FIELDS = [
    ("station_id", "string"),
    ("num_bikes_available", "int"),
    ("num_ebikes_available", "int"),
    ("num_bikes_disabled", "int"),
    ("num_docks_available", "int"),
    ("num_docks_disabled", "int"),
    ("is_installed", "int"),
    ("is_renting", "int"),
    ("is_returning", "int"),
    ("last_reported", "bigint"),
    ("eightd_has_available_keys", "boolean"),
    ("legacy_id", "string"),
]

# Station information record fields, in bronze column order.
INFORMATION_FIELDS = [
    ("station_id", "string"),
    ("name", "string"),
    ("short_name", "string"),
    ("lat", "double"),
    ("lon", "double"),
    ("capacity", "int"),
    ("region_id", "string"),
    ("station_type", "string"),
    ("has_kiosk", "boolean"),
    ("electric_bike_surcharge_waiver", "boolean"),
    ("eightd_has_key_dispenser", "boolean"),
    ("external_id", "string"),
    ("rental_methods", "string_array"),
    ("rental_uris", "string_map"),
    ("eightd_station_services", "service_array"),
]

# System region record fields, in bronze column order.
REGION_FIELDS = [
    ("region_id", "string"),
    ("name", "string"),
]

# Weather bronze columns: (column, JSON path, kind, required).
# A required path must be present in the body (an explicit null is allowed).
WEATHER_FIELDS = [
    ("temp", "$.main.temp", "double", True),
    ("feels_like", "$.main.feels_like", "double", True),
    ("humidity", "$.main.humidity", "int", True),
    ("pressure", "$.main.pressure", "int", True),
    ("wind_speed", "$.wind.speed", "double", True),
    ("wind_deg", "$.wind.deg", "int", False),
    ("rain_1h", '$.rain["1h"]', "double", False),
    ("visibility", "$.visibility", "int", False),
    ("clouds_pct", "$.clouds.all", "int", True),
    ("weather_main", "$.weather[0].main", "string", True),
    ("weather_description", "$.weather[0].description", "string", True),
    ("dt", "$.dt", "bigint", True),
]

# Top-level weather keys that the bronze weather table takes.
WEATHER_INGESTED_KEYS = ["main", "wind", "rain", "clouds", "weather", "visibility", "dt"]

EXTRACTED_AT = "_extracted_at"


def bronze_schema(fields) -> T.StructType:
    """Bronze table schema for a field list; the id and the stamp are NOT NULL."""
    out = []
    for i, field in enumerate(fields):
        name, kind = field[0], field[2] if len(field) == 4 else field[1]
        nullable = not (i == 0 and len(field) == 2 and name.endswith("_id"))
        out.append(T.StructField(name, KIND_TYPES[kind], nullable))
    out.append(T.StructField(EXTRACTED_AT, T.TimestampType(), False))
    return T.StructType(out)


STATUS_SCHEMA = bronze_schema(STATUS_FIELDS)
INFORMATION_SCHEMA = bronze_schema(INFORMATION_FIELDS)
REGION_SCHEMA = bronze_schema(REGION_FIELDS)
WEATHER_SCHEMA = bronze_schema(WEATHER_FIELDS)

STATUS_COLUMNS = [f.name for f in STATUS_SCHEMA.fields]
INFORMATION_COLUMNS = [f.name for f in INFORMATION_SCHEMA.fields]
REGION_COLUMNS = [f.name for f in REGION_SCHEMA.fields]
WEATHER_COLUMNS = [f.name for f in WEATHER_SCHEMA.fields]

# Quarantine reasons, in the order in which they are tested: a message gets
# the first that applies.
REASONS = [
    "no_response",
    "http_error",
    "bad_json",
    "missing_envelope",
    "null_id",
    "missing_field",
    "bad_type",
]

# Landing table name for each feed.
FEED_TABLES = {
    "station_status": "status_pages",
    "station_information": "information_pages",
    "system_regions": "region_responses",
    "weather": "weather_responses",
}
