"""Validate landed trip files and turn valid ones into typed bronze rows.

A trip message is comma-separated text whose first line names the fields, in
any order. It is judged whole, like the messages of the other feeds: one bad
line rejects all of its lines. The whole operator is a narrow projection of
built-in functions, without a shuffle or a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloledger.operators.parse import _transport_reason, materialize, required
from veloledger.schemas import EXTRACTED_AT

TRIP_FIELDS = [
    ("ride_id", "string"), ("bike_id", "bigint"), ("bike_type", "string"),
    ("started_at", "timestamp"), ("ended_at", "timestamp"),
    ("start_station_name", "string"), ("start_station_id", "string"),
    ("end_station_name", "string"), ("end_station_id", "string"), ("rider_type", "string"),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS] + [EXTRACTED_AT]

#: A comma and the field after it: quoted with inner quotes doubled, or plain.
FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
#: How values of the typed columns are written.
FORMATS = {"bigint": r"^-?[0-9]+$",
           "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"}


def _text(field: Column) -> Column:
    """Value of a field matched by FIELD; NULL if empty."""
    plain = F.substring(field, 2, 2_147_483_647)
    quoted = F.replace(F.regexp_replace(plain, '^"|"$', ""), F.lit('""'), F.lit('"'))
    value = F.when(plain.startswith('"'), quoted).otherwise(plain)
    return F.when(value != "", value)


def _typed(text: Column, kind: str) -> Column:
    return text if kind == "string" else F.when(text.rlike(FORMATS[kind]), text.try_cast(kind))


def parse_trips(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when valid) and ``records``, the typed trips of a valid message.

    Reasons, the first that applies: ``no_response``, ``http_error``,
    ``bad_csv`` (no first line with ``ride_id``, a line with more or fewer
    fields than the first, or an open quote), ``null_id``, ``bad_type``. A
    body with the first line only is valid and has no records.
    """
    lines = F.filter(F.split("body", "\n"), lambda line: line != "")
    d = materialize(messages, lines, "_lines")
    d = materialize(d, F.transform("_lines", lambda line: F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(FIELD), F.lit(0))), "_fields")
    d = materialize(d, F.transform(F.get("_fields", F.lit(0)), _text), "_names")
    whole = F.array_join(F.flatten("_fields"), "") == F.concat(F.lit(","), F.array_join("_lines", ","))
    even = F.forall("_fields", lambda f: F.size(f) == F.size("_names"))
    well_formed = F.coalesce(whole & even & F.array_contains("_names", "ride_id"), F.lit(False))

    def record(fields: Column) -> Column:
        texts = {name: _text(F.get(fields, (F.array_position("_names", name) - 1).cast("int")))
                 for name, _ in TRIP_FIELDS}
        fits = F.lit(True)
        for name, kind in TRIP_FIELDS:
            if kind != "string":
                fits = fits & (texts[name].isNull() | _typed(texts[name], kind).isNotNull())
        return F.struct(fits.alias("_fits"), *[_typed(texts[name], kind).alias(name) for name, kind in TRIP_FIELDS])

    trips = F.transform(F.slice("_fields", F.lit(2), F.size("_fields")), record)
    d = materialize(d, F.when(well_formed, trips), "_trips")
    reason = (_transport_reason(F.col("status_code"))
              .when(F.col("_trips").isNull(), F.lit("bad_csv"))
              .when(F.exists("_trips", lambda t: t["ride_id"].isNull()), F.lit("null_id"))
              .when(F.exists("_trips", lambda t: ~t["_fits"]), F.lit("bad_type")))
    records = F.transform("_trips", lambda t: t.dropFields("_fits"))
    return (d.withColumn("reason", reason)
            .withColumn("records", F.when(F.col("reason").isNull(), records))
            .drop("_lines", "_fields", "_names", "_trips"))


def trip_rows(parsed: DataFrame) -> DataFrame:
    """Bronze trip rows of the valid messages of :func:`parse_trips` output."""
    return (parsed.select(F.col("fetched_at").alias(EXTRACTED_AT), F.inline("records"))
            .select(*TRIP_COLUMNS[:-1], required(F.col(EXTRACTED_AT), EXTRACTED_AT).alias(EXTRACTED_AT)))
