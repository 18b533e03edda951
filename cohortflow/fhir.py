"""FHIR R4 vocabulary the jobs rely on: resource types, patient links and creation fields."""

from __future__ import annotations

# The patient-linked resource types a cohort export can select.
PATIENT_LINKED_TYPES = (
    "Patient",
    "Encounter",
    "AllergyIntolerance",
    "Condition",
    "Device",
    "DiagnosticReport",
    "DocumentReference",
    "EpisodeOfCare",
    "Immunization",
    "MedicationDispense",
    "MedicationRequest",
    "Observation",
    "Procedure",
    "ServiceRequest",
)

# Types that are only reached by following references from exported records.
HYDRATED_TYPES = (
    "Binary",
    "Location",
    "Medication",
    "Organization",
    "Practitioner",
    "PractitionerRole",
)

# Types whose patient link is the `patient` element; every other linked type uses `subject`.
PATIENT_ELEMENT_TYPES = ("AllergyIntolerance", "Device", "EpisodeOfCare", "Immunization")

# Creation ("created since") field per type: (JSON field, search parameter name or None).
# Immunization.recorded feeds watermarks but has no search parameter, so it is never filtered on.
CREATION_FIELDS = {
    "AllergyIntolerance": ("recordedDate", "date"),
    "Condition": ("recordedDate", "recorded-date"),
    "DiagnosticReport": ("issued", "issued"),
    "DocumentReference": ("date", "date"),
    "Immunization": ("recorded", None),
    "MedicationRequest": ("authoredOn", "authoredon"),
    "Observation": ("issued", "issued"),
    "ServiceRequest": ("authoredOn", "authored"),
}

# Observation categories kept when Observation has no user filter.
DEFAULT_OBSERVATION_CATEGORIES = (
    "social-history",
    "vital-signs",
    "imaging",
    "laboratory",
    "survey",
    "exam",
    "procedure",
    "therapy",
    "activity",
)

# MIME types of note attachments that inlining embeds by default.
DEFAULT_NOTE_MIMETYPES = ("text/plain", "text/html", "application/xhtml+xml")

# Origins of hydrated files, named after the second part of the file name.
HYDRATED_ORIGINS = ("referenced", "results", "members", "searched")

# Hydration outcome statuses.
ALREADY_DONE = "already_done"
NEWLY_DONE = "newly_done"
FATAL_ERROR = "fatal_error"
RETRY_ERROR = "retry_error"
IGNORED = "ignored"


def canonical_type(name: str) -> str:
    """Resolve a type name in any case to its FHIR spelling; unknown names fail."""
    known = {t.lower(): t for t in PATIENT_LINKED_TYPES + HYDRATED_TYPES}
    try:
        return known[name.strip().lower()]
    except KeyError:
        raise ValueError(f"Unknown resource type: {name!r}") from None


def resolve_types(requested) -> list[str]:
    """Expand a type request: ``'all'`` (any case) is the 14 patient-linked types."""
    if isinstance(requested, str):
        requested = [requested]
    out: list[str] = []
    for name in requested:
        expanded = PATIENT_LINKED_TYPES if name.strip().lower() == "all" else [canonical_type(name)]
        for t in expanded:
            if t not in out:
                out.append(t)
    return out
