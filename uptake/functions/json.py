"""Typed access to JSON documents through Spark's VARIANT type.

A body is parsed once with ``try_parse_json``; paths into it are then read
with ``try_variant_get``.  ``schema_of_variant`` tells a JSON integer
(``BIGINT``) from a fraction (``DECIMAL``), an exponent (``DOUBLE``), a
string, a boolean or a JSON null (``VOID``), so strict counter typing stays
in the JVM.  A path that does not exist reads as SQL NULL, which is how a
missing key is told from a key holding null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counter states, in the order the reject reasons rank them.
OK, NULL, MISSING, BAD = "ok", "null", "missing", "bad"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Follows a body while it is parsed; no body contains it.
_END = "\u0001end of body\u0001"


def parse_body(body) -> Column:
    """VARIANT of a JSON text; NULL for NULL, empty or malformed text.

    The parser ignores what follows the first value.  So the body is parsed as
    the first of two array items, the second a mark that must come next.
    """
    pair = F.call_function("try_parse_json", F.concat(F.lit("["), _c(body), F.lit(f',"{_END}"]'.replace("\u0001", "\\u0001"))))
    # The lambda binds the parsed pair, so that each body is parsed once.
    return F.transform(F.array(pair), lambda v: F.when(
        F.call_function("try_variant_get", v, F.lit("$[1]"), F.lit("string")) == _END,
        F.call_function("try_variant_get", v, F.lit("$[0]"), F.lit("variant"))))[0]


def json_kind(v) -> Column:
    """Type name of a VARIANT: ``OBJECT<..>``, ``ARRAY<..>``, ``BIGINT``, ..."""
    return F.call_function("schema_of_variant", _c(v))


def is_json_object(v) -> Column:
    return F.coalesce(json_kind(v).startswith("OBJECT<"), F.lit(False))


def is_json_array(v) -> Column:
    return F.coalesce(json_kind(v).startswith("ARRAY<"), F.lit(False))


def get_variant(v, path: str) -> Column:
    """The VARIANT at ``path``; SQL NULL when the path does not exist."""
    return F.call_function("try_variant_get", _c(v), F.lit(path), F.lit("variant"))


def get_as(v, path: str, type_name: str) -> Column:
    return F.call_function("try_variant_get", _c(v), F.lit(path), F.lit(type_name))


def array_of(v, path: str = "$") -> Column:
    """The JSON array at ``path`` as ``array<variant>``; NULL if not an array."""
    return get_as(v, path, "array<variant>")


def object_of(v, path: str = "$") -> Column:
    """The JSON object at ``path`` as ``map<string,variant>``; NULL otherwise."""
    return get_as(v, path, "map<string,variant>")


def counter_status(v, path: str) -> Column:
    """``ok`` for a JSON integer within 64 bits, ``null`` for JSON null,
    ``missing`` for an absent key and ``bad`` for anything else."""
    x = get_variant(v, path)
    kind = json_kind(x)
    return (F.when(x.isNull(), F.lit(MISSING))
            .when(kind == "VOID", F.lit(NULL))
            .when(kind == "BIGINT", F.lit(OK))
            .otherwise(F.lit(BAD)))


def counter_value(v, path: str) -> Column:
    """The counter at ``path`` as BIGINT when it is a JSON integer, else NULL."""
    x = get_variant(v, path)
    return F.when(json_kind(x) == "BIGINT", get_as(v, path, "bigint"))


def is_json_number(x) -> Column:
    """True for a VARIANT holding a JSON number of any form."""
    kind = json_kind(x)
    return (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
