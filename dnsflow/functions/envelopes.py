"""Checks and field access for JSON envelopes.

Envelopes are parsed once into a ``VARIANT`` with ``try_parse_json``; fields
are read with ``variant_get`` so that JSON types survive (``"7"`` and ``7``
differ) and a key that is present with a JSON null can be told apart from a
missing key (SQL NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"
BAD_KEY = "bad_key"
OK = "ok"

# Longest row key, in UTF-8 bytes, that the wide-column store accepts.
MAX_ROW_KEY_BYTES = 32767


REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def marked(value: Column) -> Column:
    """``VARIANT`` array of a JSON text's value and an end mark.

    The parser stops at the end of the first JSON value, so a text is parsed
    inside an array.  Text after its value breaks the array or moves the mark,
    which is the text's own hash, so that no text can hold it.
    """
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), F.sha2(value, 256), F.lit('"]')))


def sole_value(value: Column, pair: Column) -> Column:
    """The value of a JSON text from its ``marked`` form; null for invalid JSON or a null text."""
    alone = F.try_variant_get(pair, "$[1]", "string") == F.sha2(value, 256)
    return F.when(alone & F.variant_get(pair, "$[2]", "variant").isNull(), F.variant_get(pair, "$[0]", "variant"))


def path(key: str) -> str:
    """Variant path of a top-level key, quoted so any key name works."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (never null)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field(v: Column, key: str) -> Column:
    """Top-level member as a ``VARIANT``; SQL NULL when the key is absent."""
    return F.variant_get(v, path(key), "variant")


def members(v: Column) -> Column:
    """``MAP<STRING, VARIANT>`` of an object's top-level members, escapes
    decoded; null when the variant is not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_string(x: Column) -> Column:
    """True when the variant member holds a JSON string (never null)."""
    return F.coalesce(F.schema_of_variant(x) == "STRING", F.lit(False))


def string_value(x: Column) -> Column:
    """Decoded JSON string, or null for any other JSON type."""
    return F.when(is_string(x), F.variant_get(x, "$", "string"))


def text_value(x: Column, null_text: str | None = "null") -> Column:
    """Text of a member: strings decoded, JSON null as ``null_text``,
    other values as their JSON text."""
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(is_string(x), F.variant_get(x, "$", "string"))
        .when(F.is_variant_null(x), F.lit(null_text).cast("string"))
        .otherwise(F.to_json(x))
    )
