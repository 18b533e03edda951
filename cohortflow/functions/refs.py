"""FHIR reference texts: typed keys, history suffixes and patient links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortflow.fhir import PATIENT_ELEMENT_TYPES

_HISTORY_SUFFIX = r"/_history/[^/]*$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_history(ref: Column | str) -> Column:
    """Drop a trailing ``/_history/<n>`` from a reference."""
    return F.regexp_replace(_as_col(ref), _HISTORY_SUFFIX, "")


def typed_key(ref: Column | str, target_type: str | Column) -> Column:
    """``Type/id`` when the reference starts with ``Type/``, else null.

    Contained (``#...``) and absolute references and references to other types give null.
    """
    r = _as_col(ref)
    prefix = F.concat(target_type if isinstance(target_type, Column) else F.lit(target_type), F.lit("/"))
    return F.when(r.startswith(prefix), strip_history(r))


def key_id(key: Column | str) -> Column:
    """The id part of a ``Type/id`` key."""
    k = _as_col(key)
    return F.substring_index(k, "/", -1)


def key_type(key: Column | str) -> Column:
    return F.substring_index(_as_col(key), "/", 1)


def patient_id_of_reference(ref: Column | str) -> Column:
    """The id of a ``Patient/<id>`` reference (history suffix allowed), else null."""
    return F.nullif(
        F.regexp_extract(_as_col(ref), r"^Patient/([^/]+)(/_history/[^/]*)?$", 1), F.lit("")
    )


def patient_link(resource_type: Column | str, rid: Column | str,
                 subject_ref: Column | str, patient_ref: Column | str) -> Column:
    """The patient a record belongs to: a Patient's own id, else its subject or patient link."""
    rt = _as_col(resource_type)
    return (
        F.when(rt == "Patient", _as_col(rid))
        .when(rt.isin(*PATIENT_ELEMENT_TYPES), patient_id_of_reference(patient_ref))
        .otherwise(patient_id_of_reference(subject_ref))
    )


# Any string value of a "reference" key, at any depth of a compact JSON text.
_ANY_REFERENCE = r'"reference"\s*:\s*"((?:[^"\\]|\\.)*)"'


def all_references(json_text: Column | str) -> Column:
    """Array of every string value of a ``reference`` key at any depth of a JSON text."""
    return F.regexp_extract_all(_as_col(json_text), F.lit(_ANY_REFERENCE), F.lit(1))
