"""Reading FHIR elements out of JSON text without a full schema.

Records keep their original JSON text as the payload (unknown fields survive untouched); these
helpers read only the elements a job needs. Elements that FHIR allows as either one object or a
list (``type`` is a list on Encounter and one object on DocumentReference) are read as a list
either way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODING = "struct<system:string, code:string>"
CODEABLE_CONCEPTS = f"array<struct<coding:array<{CODING}>, text:string>>"
IDENTIFIERS = "array<struct<system:string, value:string>>"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_text(json_text: Column | str, path: str) -> Column:
    """Text of the element at a dotted path (``meta.lastUpdated``), or null."""
    return F.get_json_object(_as_col(json_text), "$." + path)


def as_list_text(element_text: Column) -> Column:
    """JSON text of a list, wrapping a single element in brackets."""
    t = F.trim(element_text)
    return F.when(t.startswith("["), t).when(t.isNotNull(), F.concat(F.lit("["), t, F.lit("]")))


def codings(json_text: Column | str, path: str) -> Column:
    """Every coding of a CodeableConcept element, or of a list of them, as an array."""
    concepts = F.from_json(as_list_text(field_text(json_text, path)), CODEABLE_CONCEPTS)
    flat = F.flatten(F.transform(F.coalesce(concepts, F.array()), lambda cc: F.coalesce(cc["coding"], F.array())))
    return F.filter(flat, lambda c: c.isNotNull())


def identifiers(json_text: Column | str, path: str = "identifier") -> Column:
    parsed = F.from_json(as_list_text(field_text(json_text, path)), IDENTIFIERS)
    return F.coalesce(parsed, F.array())
