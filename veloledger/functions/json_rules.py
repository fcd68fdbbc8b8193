"""Column expressions that test and convert JSON values held as VARIANT.

Bodies are parsed once with ``try_parse_json``; the VARIANT value keeps the
exact JSON type of every leaf (``BIGINT`` for an integer literal, ``DECIMAL``
for a literal with a fraction, ``DOUBLE`` for an exponent, ``STRING``,
``BOOLEAN``, ``VOID`` for null), which is what strict typing needs: ``15``
fits an int column, ``15.0`` and ``true`` do not. All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from veloledger.schemas import KIND_TYPES

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL NULL when the path is absent."""
    return F.variant_get(v, path, "variant")


def present(v: Column) -> Column:
    """True when the key exists, even if it holds JSON null."""
    return v.isNotNull()


def has_value(v: Column) -> Column:
    """True when the key exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(t: Column) -> Column:
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")


def _elements(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def fits(v: Column, kind: str) -> Column:
    """True when the value at ``v`` can be stored in a column of ``kind``.

    Absent keys and JSON nulls always fit (they become NULL).
    """
    t = _type(v)
    if kind == "int":
        ok = (t == "BIGINT") & F.try_variant_get(v, "$", "bigint").between(INT_MIN, INT_MAX)
    elif kind == "bigint":
        ok = t == "BIGINT"
    elif kind == "double":
        ok = _is_number(t)
    elif kind == "string":
        ok = t == "STRING"
    elif kind == "boolean":
        ok = t == "BOOLEAN"
    elif kind == "string_array":
        ok = t.startswith("ARRAY") & F.forall(
            _elements(v), lambda e: F.schema_of_variant(e).isin("STRING", "VOID"))
    elif kind == "service_array":
        ok = t.startswith("ARRAY") & F.forall(
            _elements(v), lambda e: F.schema_of_variant(e).isin("STRING", "VOID")
            | F.schema_of_variant(e).startswith("OBJECT"))
    elif kind == "string_map":
        ok = t.startswith("OBJECT") & F.forall(
            F.map_values(F.try_variant_get(v, "$", "map<string,variant>")),
            lambda e: F.schema_of_variant(e).isin("STRING", "VOID"))
    else:
        raise ValueError(f"unknown field kind {kind}")
    return ~has_value(v) | F.coalesce(ok, F.lit(False))


def value(v: Column, kind: str) -> Column:
    """The value at ``v`` converted to the column type of ``kind``.

    Only meaningful where :func:`fits` is true. ``service_array`` values are
    produced elsewhere (object elements must keep their written key order).
    """
    return F.try_variant_get(v, "$", KIND_TYPES[kind].simpleString())
