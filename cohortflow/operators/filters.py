"""Type selection, search filters and since cutoffs as predicates on resource rows.

A resource frame has ``resource_type`` and a JSON text column (``body`` by default). Every
operator here is a single ``filter`` (or a ``left_semi`` against a small declared-types table),
so Catalyst fuses it into the scan's stage.

Filters are plain data::

    {"Observation": [{"category": ["laboratory"]}, {"status": ["amended"]}]}

Per type, the filters are ORed; within one filter the terms are ANDed; a term's values are
ORed. A type without filters passes whole. Token values may be ``system|code``; date values
take a ``gt``/``ge``/``lt``/``le``/``eq`` prefix. A row missing the element never matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.fhir import (
    CREATION_FIELDS,
    DEFAULT_OBSERVATION_CATEGORIES,
    PATIENT_ELEMENT_TYPES,
    resolve_types,
)
from cohortflow.functions.dates import fhir_hi, fhir_lo, utc_instant
from cohortflow.functions.jsonpath import codings, field_text, identifiers
from cohortflow.functions.refs import strip_history

TypeFilters = Mapping[str, Sequence[Mapping[str, Sequence[str]]]]

# Search parameters we evaluate, by kind, with the element they read.
_SCALARS = {"status": "status", "intent": "intent", "gender": "gender", "active": "active"}
_CODED = {
    "category": "category",
    "code": "code",
    "clinical-status": "clinicalStatus",
    "verification-status": "verificationStatus",
    "severity": "severity",
    "type": "type",
}
_PRESENCE = {"_id": "id", "identifier": "identifier", "patient": "patient", "subject": "subject",
             "encounter": "encounter", "practitioner": "practitioner"}
# What the search parameter ``date`` reads where that isn't the creation field.
_DATE_ELEMENTS = {
    "Observation": "effectiveDateTime",
    "DiagnosticReport": "effectiveDateTime",
    "Encounter": "period.start",
    "EpisodeOfCare": "period.start",
    "Procedure": "performedDateTime",
    "Immunization": "occurrenceDateTime",
    "AllergyIntolerance": "recordedDate",
}
_CREATION_SEARCH = {
    search: field for rtype, (field, search) in CREATION_FIELDS.items() if search is not None
}


def _token_match(codes: Column, value: str) -> Column:
    if "|" in value:
        system, code = value.split("|", 1)
        if system:
            return F.exists(codes, lambda c: (c["system"] == system) & (c["code"] == code))
        return F.exists(codes, lambda c: (c["code"] == code) & c["system"].isNull())
    return F.exists(codes, lambda c: c["code"] == value)


def _date_match(text: Column, value: str) -> Column:
    prefix, bound = (value[:2], value[2:]) if value[:2] in ("gt", "ge", "lt", "le", "eq") else ("eq", value)
    lo, hi = fhir_lo(text), fhir_hi(text)
    blo, bhi = fhir_lo(F.lit(bound)), fhir_hi(F.lit(bound))
    return {
        "gt": hi > bhi,
        "ge": hi >= blo,
        "lt": lo < blo,
        "le": lo <= bhi,
        "eq": (lo >= blo) & (hi <= bhi),
    }[prefix]


def _date_element(rtype: str, param: str) -> str:
    if param == "_lastUpdated":
        return "meta.lastUpdated"
    if param == "date" and rtype in _DATE_ELEMENTS:
        return _DATE_ELEMENTS[rtype]
    field, search = CREATION_FIELDS.get(rtype, (None, None))
    if search == param:
        return field
    raise ValueError(f"Date parameter {param!r} is not defined for {rtype}")


def term_predicate(rtype: str, param: str, values: Sequence[str], json_col: str = "body") -> Column:
    """One search term on rows of one type: true when any value matches."""
    body = F.col(json_col)
    if param.endswith(":missing"):
        name = param[: -len(":missing")]
        element = _CODED.get(name) or _SCALARS.get(name) or _PRESENCE.get(name)
        if element is None:
            element = _date_element(rtype, name)
        present = field_text(body, element).isNotNull()
        wanted = [v.lower() == "true" for v in values]
        return F.lit(False) if not wanted else (~present if all(wanted) else present if not any(wanted) else F.lit(True))
    preds: list[Column] = []
    for v in values:
        if param == "_id":
            preds.append(field_text(body, "id") == v)
        elif param in _SCALARS:
            preds.append(field_text(body, _SCALARS[param]) == v)
        elif param in _CODED:
            preds.append(_token_match(codings(body, _CODED[param]), v))
        elif param == "identifier":
            preds.append(_token_match(
                F.transform(identifiers(body), lambda i: F.struct(i["system"].alias("system"), i["value"].alias("code"))), v))
        elif param in ("patient", "subject"):
            element = "patient.reference" if rtype in PATIENT_ELEMENT_TYPES else "subject.reference"
            target = v if "/" in v else f"Patient/{v}"
            preds.append(strip_history(field_text(body, element)) == target)
        elif param == "practitioner":
            target = v if "/" in v else f"Practitioner/{v}"
            preds.append(strip_history(field_text(body, "practitioner.reference")) == target)
        elif param == "_lastUpdated" or param == "date" or param in _CREATION_SEARCH:
            preds.append(_date_match(field_text(body, _date_element(rtype, param)), v))
        else:
            raise ValueError(f"Search parameter {param!r} is not supported")
    out = F.lit(False)
    for p in preds:
        out = out | F.coalesce(p, F.lit(False))
    return out


def filter_predicate(filters: TypeFilters, json_col: str = "body") -> Column:
    """One boolean column for a whole filter set; types without filters pass."""
    rt = F.col("resource_type")
    expr = None
    for rtype, alternatives in filters.items():
        if not alternatives:
            continue
        any_alt = F.lit(False)
        for alt in alternatives:
            all_terms = F.lit(True)
            for param, values in alt.items():
                all_terms = all_terms & term_predicate(rtype, param, list(values), json_col)
            any_alt = any_alt | all_terms
        expr = F.when(rt == rtype, any_alt) if expr is None else expr.when(rt == rtype, any_alt)
    return F.lit(True) if expr is None else expr.otherwise(F.lit(True))


def filter_key(alternative: Mapping[str, Sequence[str]]) -> str:
    """Ledger text of one filter: sorted ``name=v1,v2&...``."""
    return "&".join(f"{k}={','.join(v)}" for k, v in sorted(alternative.items()))


def apply_type_filters(df: DataFrame, filters: TypeFilters, types: Sequence[str] | None = None,
                       json_col: str = "body") -> DataFrame:
    """Rows passing the per-type filters. A filter on a type outside ``types`` fails."""
    if types is not None:
        stray = set(filters) - set(types)
        if stray:
            raise ValueError(f"Filters given for unselected types: {sorted(stray)}")
    return df.filter(filter_predicate(filters, json_col))


def select_types(df: DataFrame, types, declared: DataFrame | None = None) -> DataFrame:
    """Rows of the requested types (``'all'`` is the 14 patient-linked types) that the source declares.

    ``declared`` has one ``resource_type`` column; without it every type counts as declared. It
    is one row per FHIR type the source supports, so its size is bounded by the standard.
    """
    wanted = resolve_types(types)
    out = df.filter(F.col("resource_type").isin(*wanted))
    if declared is not None:
        out = out.join(F.broadcast(declared.select("resource_type").distinct()), "resource_type", "left_semi")
    return out


def default_observations(df: DataFrame, categories: Sequence[str] = DEFAULT_OBSERVATION_CATEGORIES,
                         json_col: str = "body") -> DataFrame:
    """Keep Observations with a default category code (exact, case-sensitive); other types pass."""
    codes = codings(F.col(json_col), "category")
    keep = F.exists(codes, lambda c: c["code"].isin(*categories))
    return df.filter((F.col("resource_type") != "Observation") | F.coalesce(keep, F.lit(False)))


def updated_instant(json_col: str = "body") -> Column:
    return fhir_lo(field_text(F.col(json_col), "meta.lastUpdated"))


def updated_since(df: DataFrame, since: str, json_col: str = "body") -> DataFrame:
    """Rows whose ``lo(meta.lastUpdated)`` is strictly after ``since``; adds ``updated_at``."""
    return df.withColumn("updated_at", updated_instant(json_col)).filter(
        F.col("updated_at") > utc_instant(since)
    )


def creation_field_text(json_col: str = "body", searchable_only: bool = True) -> Column:
    """The type's creation field text (null for types without one)."""
    rt = F.col("resource_type")
    expr = None
    for rtype, (field, search) in CREATION_FIELDS.items():
        if searchable_only and search is None:
            continue
        val = field_text(F.col(json_col), field)
        expr = F.when(rt == rtype, val) if expr is None else expr.when(rt == rtype, val)
    return expr


def has_creation_search(rt: Column) -> Column:
    return rt.isin(*[t for t, (_, s) in CREATION_FIELDS.items() if s is not None])


def created_since(df: DataFrame, since: str, json_col: str = "body") -> DataFrame:
    """Rows created strictly after ``since`` by ``hi`` of their type's creation field.

    Types without a searchable creation field pass whole and are marked ``is_full``.
    """
    dated = has_creation_search(F.col("resource_type"))
    hi = fhir_hi(creation_field_text(json_col))
    return df.withColumn("is_full", ~dated).filter(
        ~dated | F.coalesce(hi > utc_instant(since), F.lit(False))
    )


def since_per_type(df: DataFrame, cutoffs: Mapping[str, str | None], mode: str = "updated",
                   json_col: str = "body") -> DataFrame:
    """A separate cutoff per type; a null or absent cutoff keeps all history.

    ``mode`` is ``updated`` (``lo`` of ``meta.lastUpdated``) or ``created`` (``hi`` of the
    creation field; types without one pass whole).
    """
    rt = F.col("resource_type")
    cut = None
    for rtype, c in cutoffs.items():
        if c is None:
            continue
        cut = F.when(rt == rtype, utc_instant(c)) if cut is None else cut.when(rt == rtype, utc_instant(c))
    if cut is None:
        return df
    if mode == "updated":
        instant = updated_instant(json_col)
        keep = cut.isNull() | F.coalesce(instant > cut, F.lit(False))
    elif mode == "created":
        instant = fhir_hi(creation_field_text(json_col))
        keep = cut.isNull() | ~has_creation_search(rt) | F.coalesce(instant > cut, F.lit(False))
    else:
        raise ValueError(f"Unknown since mode {mode!r}")
    return df.filter(keep)
