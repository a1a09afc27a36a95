"""Strict JSON parsing."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftalk.functions.text import concat_text

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "error",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# The key is random so that a payload cannot spoof it and close the envelope early.
_SENTINEL_FIELD = f"seal_{uuid4().hex}"


def _parse_with_envelope(text: Column, schema: str) -> Column:
    """Wrap the text in the ``objects`` array of a JSON envelope and parse the result.

    ``from_json`` alone stops after the first value, so it accepts trailing garbage or concatenated responses.
    The parser has to consume the entire text to reach the envelope's sentinel field.
    """
    envelope = concat_text('{"objects":[', text, f'],"{_SENTINEL_FIELD}":true}}')
    return F.from_json(
        envelope,
        f"objects array<struct<{schema}>>, {_SENTINEL_FIELD} boolean, error string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_envelope(envelope: Column) -> Column:
    return (
        envelope["error"].isNull()
        & envelope[_SENTINEL_FIELD]
        & (F.size(envelope["objects"]) == 1)
    )


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse text that is exactly one JSON object using the DDL ``schema``; return null for anything else.

    Values of the wrong type become null. Text is parsed a second time only if the first parse fails, to
    distinguish a type mismatch from malformed JSON.
    """

    def extract_object(envelope: Column) -> Column:
        parsed = F.get(envelope["objects"], 0)
        is_single_object = F.exists(
            F.array(_parse_with_envelope(text, f"{_SENTINEL_FIELD} string")),
            _is_valid_envelope,
        )
        partial_result = F.coalesce(parsed, F.from_json(F.lit("{}"), schema))
        return F.when(_is_valid_envelope(envelope), parsed).when(
            is_single_object, partial_result
        )

    # Bind the envelope to a lambda variable so that it is parsed once, however many of its fields are read.
    return F.transform(F.array(_parse_with_envelope(text, schema)), extract_object)[0]


def parse_json_int(value: Column) -> Column:
    """Cast a JSON number read as a string (``24``, ``24.0`` or ``"24"``) to int; null if invalid or out of range."""
    return value.try_cast("double").try_cast("int")
