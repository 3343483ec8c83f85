"""JSON decoding of raw messages and encoding of scored rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from commentpulse.schema import RAW_FIELDS, RAW_SCHEMA, SCORED_FIELDS


STRICT = {"allowSingleQuotes": "false"}


def decode_value(value: Column | str, schema: StructType = RAW_SCHEMA) -> Column:
    """Struct of ``schema`` parsed from a binary UTF-8 JSON payload.

    Keys match case-sensitively and extra keys are ignored.  A payload that is
    null, not valid UTF-8, malformed, truncated or not an object yields a
    struct whose fields are all null; a wrongly typed ``created_utc`` nulls only
    that field.  ``NaN`` and ``Infinity`` (bare or quoted) are kept as doubles.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = F.try_validate_utf8(v.cast("string"))
    # The parser stops after the first value; as elements of an array, more values or trailing text show.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), STRICT)
    null_struct = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    # The condition picks the index, not the element: Spark then parses once for both, which it does not across a branch.
    single = F.get(parsed, F.when(F.size(parsed) == 1, F.lit(0)))
    return F.coalesce(single, null_struct)


def encode_json(columns: list[str] = SCORED_FIELDS) -> Column:
    """One JSON object holding ``columns``; null fields are omitted.

    Timestamps are written as ISO-8601 text with a zone offset, to the
    millisecond, as Spark's JSON writer does by default.
    """
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def decode_json(value: Column | str, schema: StructType) -> Column:
    """Struct of ``schema`` from JSON text (or UTF-8 bytes) with an explicit schema."""
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v.cast("string"), schema)


def is_undecodable(decoded: DataFrame) -> Column:
    """True when all nine raw fields of a decoded message are null."""
    cond = F.lit(True)
    for name in RAW_FIELDS:
        cond = cond & F.col(name).isNull()
    return cond
