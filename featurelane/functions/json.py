"""Strict JSON decoding of log payloads, entirely in Spark expressions.

A payload is accepted only when it is valid UTF-8 holding exactly one JSON
object with no repeated member name. Members are read with their JSON type
checked, so a number is never mistaken for a string or a string for a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON integer types as ``schema_of_variant`` names them.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def utf8_text(value: Column) -> Column:
    """The payload bytes as text; null when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def json_document(text: Column) -> Column:
    """``text`` parsed as the only element of a JSON array, or null if invalid.

    ``try_parse_json`` rejects repeated member names but stops reading after
    the first value, so the text is wrapped in ``[...]``: trailing content then
    becomes a second element or a syntax error. A ``]`` in the text could close
    the array early; such a text must also parse as the value of a member.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(~F.contains(text, F.lit("]")) | member.isNotNull(), wrapped)


def json_object(text: Column, document: Column | None = None) -> Column:
    """Parse ``text`` as one JSON object; null when it is anything else.

    ``document`` is ``json_document(text)`` when already computed.
    """
    wrapped = json_document(text) if document is None else document
    single = F.variant_get(wrapped, "$[1]", "variant").isNull()
    is_object = text.rlike(r"^[ \t\n\r]*\{")
    return F.when(wrapped.isNotNull() & single & is_object,
                  F.variant_get(wrapped, "$[0]", "variant"))


def member_type(obj: Column, name: str) -> Column:
    """The JSON type of member ``name`` (``STRING``, ``BIGINT``, ``VOID`` ...)."""
    return F.schema_of_variant(F.variant_get(obj, f"$.{name}", "variant"))


def member_string(obj: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON string, exactly as given; else null."""
    return F.when(member_type(obj, name) == "STRING",
                  F.variant_get(obj, f"$.{name}", "string"))


def member_int32(obj: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON integer within 32 bits; else null."""
    return F.when(member_type(obj, name).isin(*_INTEGER_TYPES),
                  F.try_variant_get(obj, f"$.{name}", "int"))
