"""Validate landed messages and turn valid ones into typed bronze rows.

A message is judged whole: one bad record rejects every record of its page.
The checks run in a fixed order and the first that fails names the reason
(see :data:`veloledger.schemas.REASONS`).

Most pages of the feeds with plain fields are right, and one typed read of the
body proves it. All others are judged field by field: the body is parsed into
a VARIANT. For the bike feeds the records array is mapped, inside the same row, to an array of typed structs that also
carries each record's worst problem; the message's reason is the worst of
them. Typing uses the exact JSON type VARIANT keeps (see
:mod:`veloledger.functions.json_rules`). No shuffle and no Python worker is
involved: the whole operator is a narrow projection, so it scales with the
number of scan tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veloledger.functions import json_rules as J
from veloledger.schemas import (EXTRACTED_AT, INFORMATION_FIELDS, KIND_TYPES, REGION_FIELDS,
                                STATUS_FIELDS, WEATHER_FIELDS)

_SEVERITY = "_severity"
_NULL_ID, _BAD_TYPE = 2, 1

# Where each bike feed keeps its records, and their field list.
GBFS_FEEDS = {
    "station_status": ("stations", STATUS_FIELDS),
    "station_information": ("stations", INFORMATION_FIELDS),
    "system_regions": ("regions", REGION_FIELDS),
}


def _transport_reason(status_code: Column) -> Column:
    return (F.when(status_code.isNull(), F.lit("no_response"))
            .when(~status_code.between(200, 299), F.lit("http_error")))


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _raw_services(body: Column, records_key: str) -> Column:
    # Object elements must be kept as compact JSON in their written key order;
    # VARIANT sorts object keys, so this one column is read as raw text.
    schema = f"struct<data:struct<{records_key}:array<struct<eightd_station_services:array<string>>>>>"
    return F.from_json(body, schema)["data"][records_key]


def _struct_type(fields, typed: bool) -> str:
    parts = []
    for name, kind in fields:
        spark_type = KIND_TYPES[kind].simpleString() if typed else "variant"
        parts.append(f"`{name}`: {spark_type}")
    return f"array<struct<{', '.join(parts)}>>"


def _record(r: Column, fields) -> Column:
    id_name = fields[0][0]
    type_ok = F.lit(True)
    for name, kind in fields:
        type_ok = type_ok & J.fits(r[name], kind)
    severity = (F.when(r.isNull() | ~J.has_value(r[id_name]), F.lit(_NULL_ID))
                .when(~type_ok, F.lit(_BAD_TYPE)).otherwise(F.lit(0)))
    values = [J.value(r[name], kind).alias(name) for name, kind in fields]
    return F.struct(severity.alias(_SEVERITY), *values)


#: Kinds that :func:`_plain_records` can read.
_PLAIN_KINDS = {"int", "bigint", "boolean", "string"}
_STRICT_JSON = {"columnNameOfCorruptRecord": "_unfit", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _typed_body(body: Column, records_key: str, fields) -> Column:
    """The body read with its column types; ``_unfit`` is set if any number or boolean is of another type."""
    types = ", ".join(f"`{name}`: {KIND_TYPES[kind].simpleString()}" for name, kind in fields)
    return F.from_json(body, f"struct<data: struct<{records_key}: array<struct<{types}>>>, _unfit: string>", _STRICT_JSON)


def _texts_are_strings(body: Column, fields) -> Column:
    """True if no string field of the body can hold another type; the typed read would take that as text.

    Without a backslash, a field's name and the quotes around it stand in the
    body as they are, so what follows tells the type.
    """
    ok = ~body.contains("\\")
    for name, kind in fields:
        if kind == "string":
            ok = ok & ~body.rlike(f'"{name}"\\s*:\\s*[^"n\\s]')
    return ok


def _plain_records(body: Column, records_key: str, fields) -> Column:
    """Typed records of the body if all of them are right; NULL if any needs a closer look."""
    id_name = fields[0][0]

    def right(typed: Column) -> Column:
        records = typed["data"][records_key]
        return F.when(typed["_unfit"].isNull() & F.forall(records, lambda r: r[id_name].isNotNull()), records)

    return F.when(_texts_are_strings(body, fields), _let(_typed_body(body, records_key, fields), right))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _judged(v: Column, body: Column, records_key: str, fields) -> Column:
    """Problem (NULL if none) and typed records of a body parsed as ``v``, field by field."""
    checks = F.try_variant_get(v, f"$.data.{records_key}", _struct_type(fields, typed=False))

    def outcome(checked: Column) -> Column:
        worst = F.array_max(F.transform(checked, lambda r: r[_SEVERITY]))
        problem = (F.when(checked.isNull(), F.when(_is_object(v), F.lit("missing_envelope")).otherwise(F.lit("bad_json")))
                   .when(worst == _NULL_ID, F.lit("null_id"))
                   .when(worst == _BAD_TYPE, F.lit("bad_type")))
        records = F.transform(checked, lambda r: r.dropFields(_SEVERITY))
        if any(kind == "service_array" for _, kind in fields):
            records = F.zip_with(records, _raw_services(body, records_key), lambda r, s: r.withField(
                "eightd_station_services", s["eightd_station_services"]))
        return F.struct(problem.alias("problem"), records.alias("records"))

    return _let(F.transform(checks, lambda r: _record(r, fields)), outcome)


def materialize(df: DataFrame, column: Column, name: str) -> DataFrame:
    """Add ``column`` as ``name``, computed exactly once per row.

    The optimizer otherwise substitutes a projected expression into each of
    its consumers, which would parse a body once per reference. A one-row
    generator is a boundary it does not look through.
    """
    return df.select("*", F.inline(F.array(F.struct(column.alias(name)))))


def parse_gbfs(messages: DataFrame, feed: str, keep_variant: bool = False) -> DataFrame:
    """Add ``reason`` (NULL when valid) and ``records`` to bike-feed messages.

    ``records`` is the array of typed record structs of a valid message, one
    per element of ``data.stations`` / ``data.regions``; NULL otherwise.

    Where the typed read doesn't settle it, the records array is cast once to
    structs of VARIANT fields (exact JSON types for the checks), and one pass
    over that array gives each record's worst problem and typed values. A
    non-object element casts to NULL, which counts as a record without an id.
    All of it is one expression, so only its result is written to a row.
    """
    records_key, fields = GBFS_FEEDS[feed]
    body = F.col("body")
    if keep_variant:
        messages = materialize(messages, F.try_parse_json(body), "_v")

    def closer_look() -> Column:
        return _let(F.col("_v") if keep_variant else F.try_parse_json(body),
                    lambda v: _judged(v, body, records_key, fields))
    if all(kind in _PLAIN_KINDS for _, kind in fields):
        outcome = _let(_plain_records(body, records_key, fields), lambda plain: F.when(
            plain.isNotNull(), F.struct(F.lit(None).cast("string").alias("problem"), plain.alias("records")))
            .otherwise(closer_look()))
    else:
        outcome = closer_look()
    reason = _transport_reason(F.col("status_code")).otherwise(F.col("_outcome.problem"))
    return (materialize(messages, outcome, "_outcome").withColumn("reason", reason)
            .withColumn("records", F.when(F.col("reason").isNull(), F.col("_outcome.records"))).drop("_outcome"))


def kept_for_writes(parsed: DataFrame) -> DataFrame:
    """Persist parsed messages, so that the writes of valid rows and of rejected messages share one parse.

    Only rejected messages keep their body; a valid one's is in its records.
    """
    body = F.when(F.col("reason").isNotNull(), F.col("body"))
    return parsed.withColumn("body", body).persist(StorageLevel.MEMORY_AND_DISK)


def required(c: Column, what: str) -> Column:
    """``c``, failing the job if it is NULL (bronze ids and stamps are NOT NULL)."""
    return F.when(c.isNull(), F.raise_error(F.lit(f"{what} is null"))).otherwise(c)


def fail_on_reject(parsed: DataFrame) -> DataFrame:
    """Guard that fails the job at the first rejected message, naming its feed and fetch time.

    For loads that must stop rather than quarantine (a single scheduled fetch,
    say); the default jobs quarantine instead.
    """
    message = F.concat(F.lit("rejected "), F.col("feed"), F.lit(" message fetched at "),
                       F.col("fetched_at").cast("string"), F.lit(": "), F.col("reason"))
    return parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(message))
                             .otherwise(F.col("reason")))


def gbfs_rows(parsed: DataFrame, feed: str) -> DataFrame:
    """Bronze rows of the valid messages of :func:`parse_gbfs` output.

    ``records`` is NULL for rejected messages, so no filter is needed (a
    filter on ``reason`` would make the optimizer evaluate the checks twice).
    """
    _, fields = GBFS_FEEDS[feed]
    names = [name for name, _ in fields]
    id_name = names[0]
    return (parsed.select(F.col("fetched_at").alias(EXTRACTED_AT), F.inline("records"))
            .select(required(F.col(id_name), id_name).alias(id_name), *names[1:],
                    required(F.col(EXTRACTED_AT), EXTRACTED_AT).alias(EXTRACTED_AT)))


def parse_weather(messages: DataFrame, keep_variant: bool = False) -> DataFrame:
    """Add ``reason`` (NULL when valid) and the typed weather columns."""
    df = materialize(messages, F.try_parse_json(F.col("body")), "_v")
    values = {name: J.field(F.col("_v"), path) for name, path, _, _ in WEATHER_FIELDS}
    all_required = F.lit(True)
    type_ok = F.lit(True)
    for name, _, kind, required in WEATHER_FIELDS:
        if required:
            all_required = all_required & J.present(values[name])
        type_ok = type_ok & J.fits(values[name], kind)
    reason = (_transport_reason(F.col("status_code"))
              .when(F.col("_v").isNull() | ~_is_object(F.col("_v")), F.lit("bad_json"))
              .when(~all_required, F.lit("missing_field"))
              .when(~type_ok, F.lit("bad_type")))
    typed = [J.value(values[name], kind).alias(name) for name, _, kind, _ in WEATHER_FIELDS]
    out = df.select("*", reason.alias("reason"), *typed)
    return out if keep_variant else out.drop("_v")


def weather_rows(parsed: DataFrame) -> DataFrame:
    """Bronze weather rows of the valid messages of :func:`parse_weather` output."""
    names = [name for name, _, _, _ in WEATHER_FIELDS]
    return (parsed.where(F.col("reason").isNull())
            .select(*names, required(F.col("fetched_at"), EXTRACTED_AT).alias(EXTRACTED_AT)))


def parse_feed(messages: DataFrame, feed: str, keep_variant: bool = False) -> DataFrame:
    """Validate messages of any of the four feeds (``_v`` keeps the parsed body if asked)."""
    if feed == "weather":
        return parse_weather(messages, keep_variant)
    return parse_gbfs(messages, feed, keep_variant)


def feed_rows(parsed: DataFrame, feed: str) -> DataFrame:
    """Bronze rows from parsed messages of any feed."""
    if feed == "weather":
        return weather_rows(parsed)
    return gbfs_rows(parsed, feed)


def message_reasons(messages_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Reason (NULL when valid) for landed messages of several feeds.

    ``messages_by_feed`` maps each feed to its landed messages (one landing
    table each); every message is judged by its feed's rules. Adds
    ``reason`` and ``units`` (records the message gives; 1 for a valid
    weather message) to the landing columns.
    """
    out = None
    for feed, messages in messages_by_feed.items():
        parsed = parse_feed(messages, feed)
        if feed == "weather":
            units = F.when(F.col("reason").isNull(), F.lit(1)).otherwise(F.lit(0))
        else:
            units = F.when(F.col("reason").isNull(), F.size("records")).otherwise(F.lit(0))
        parsed = parsed.select(*messages.columns, "reason", units.cast("bigint").alias("units"))
        out = parsed if out is None else out.unionByName(parsed)
    return out
