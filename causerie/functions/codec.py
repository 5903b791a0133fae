"""JSON encoding and decoding of chat messages.

On the wire a message is a JSON object with seven string keys.  Keys are
case-sensitive; unknown keys are ignored; a JSON number (as ``UserID``
sometimes is) is kept as the digits written.  Decoding is permissive: a NULL
payload or one that is not one complete JSON object yields seven NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire keys of a message, in order, and the column each one becomes.
WIRE_KEYS = ["Date", "Channel", "ServerID", "ServerName", "UserID", "Message", "Attachments"]
FIELD_NAMES = ["date", "channel", "server_id", "server_name", "user_id", "message", "attachments"]

# The log holds JSON as its standard defines it, without the parser's extensions.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(value: Column) -> Column:
    """The payload as UTF-8 text (the log stores bytes)."""
    return value.cast("string")


def parse_payload(text: Column, keys: list[str] = WIRE_KEYS) -> Column:
    """The payload as an array for :func:`one_object`, with the given wire keys as strings.

    Spark's parser stops after the first value of a text, so the payload is
    parsed as the first element of an array whose second element is a mark:
    anything that follows the object keeps the mark from its place.  The mark is
    a hash of the payload, so that no payload holds its own.
    """
    schema = ", ".join(f"{k}: STRING" for k in [*keys, "_end"])
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"'), F.xxhash64(text), F.lit('"}]')), f"array<struct<{schema}>>", STRICT)


def one_object(parsed: Column, text: Column) -> Column:
    """The message struct, or NULL unless the payload is one complete JSON object."""
    return F.when((F.size(parsed) == 2) & (parsed[1]["_end"] == F.xxhash64(text).cast("string")), parsed[0])


def number_as_written(text: Column, key: str, value: Column) -> Column:
    """``value`` of ``key``, or its digits in the payload if it is a number that the parser writes anew, such as 1.10."""
    written = F.nullif(F.regexp_extract(text, rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), F.lit(""))
    return F.when(value.contains(".") | value.contains("E"), F.coalesce(written, value)).otherwise(value)


def has_known_key(text: Column) -> Column:
    """True when the JSON object holds at least one of the seven wire keys."""
    return F.arrays_overlap(F.json_object_keys(text), F.array(*[F.lit(k) for k in WIRE_KEYS]))


def encode_message(*fields: Column) -> Column:
    """JSON text of a message with all seven keys present, as strings."""
    cols = fields if fields else [F.col(n) for n in FIELD_NAMES]
    pairs = [c.cast("string").alias(k) for k, c in zip(WIRE_KEYS, cols)]
    return F.to_json(F.struct(*pairs), {"ignoreNullFields": "false"})
