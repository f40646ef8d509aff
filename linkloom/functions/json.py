"""Parsing JSON update bodies under a fixed record schema.

Rules, applied per field of the schema:

* a field that is absent, JSON null, or of a JSON type that does not fit its
  column is null (a quoted number in an integer column, a string in a
  double column, ``5.0`` for an integer key);
* a JSON number given for a text column yields its JSON text as written (``1.50``, ``1e3``);
* timestamps are ISO-8601 text read as UTC, and a number is no timestamp;
* unknown fields are ignored.

The body itself is classified as a JSON object or not; anything else (empty
text, ``not json``, an array, a bare scalar, text after the object, names or
values in single quotes) is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON value kinds (as named by schema_of_variant) a text column accepts:
# strings, and numbers, which keep their JSON text.
_TEXT_COMPATIBLE = r"^(STRING|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


_NUMBER = r'(?s)\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
"""What stands before a number since the last one, strings skipped whole, and the number."""

_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: Column) -> Column:
    """True when the text is a JSON object (``{}`` included), else false."""
    # Text after the object goes unnoticed unless more JSON, which no body can foresee, has to follow it.
    mark = F.xxhash64(body).cast("string")
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(","), mark, F.lit("]")), "array<string>", _STRICT)
    whole = (F.size(parts) == 2) & (F.try_element_at(parts, F.lit(2)) == mark)
    return F.coalesce(body.rlike(r"^[ \t\r\n]*\{") & whole, F.lit(False))


def _numbers_quoted(body: Column) -> Column:
    """The body with every number turned into a string of the same characters."""
    return F.regexp_replace(body, _NUMBER, '$1"$2"')


def parse_json_record(body: Column, schema: T.StructType) -> Column:
    """Parse a JSON object body into a struct of ``schema`` with the rules above."""
    parsed = F.from_json(body, schema, {"timeZone": "UTC", **_STRICT})
    kinds = {
        f.name: _TEXT_COMPATIBLE if isinstance(f.dataType, T.StringType) else "^STRING$"
        for f in schema.fields
        if isinstance(f.dataType, (T.StringType, T.TimestampType))
    }
    if not kinds:
        return parsed
    variant = F.try_parse_json(body)
    texts = T.StructType([f for f in schema.fields if isinstance(f.dataType, T.StringType)])
    as_written = F.from_json(_numbers_quoted(body), texts, _STRICT)  # else 1.50 would become 1.5
    fields = []
    for f in schema.fields:
        value = parsed[f.name]
        if f.name in kinds:
            kind = F.schema_of_variant(F.try_variant_get(variant, f"$['{f.name}']", "variant"))
            # When the variant parse gives up (duplicate keys), keep from_json's value.
            ok = variant.isNull() | kind.rlike(kinds[f.name])
            if isinstance(f.dataType, T.StringType):
                value = F.when(value.isNotNull(), as_written[f.name])
            value = F.when(ok, value)
        fields.append(value.alias(f.name))
    return F.when(parsed.isNotNull(), F.struct(*fields))


def field_names(body: Column) -> Column:
    """Top-level field names of a JSON object body (null for non-objects)."""
    return F.json_object_keys(body)
