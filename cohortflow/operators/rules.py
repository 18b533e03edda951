"""The reference-following rules behind hydration, as data.

Each rule says: rows of ``source`` name records of ``target`` at these element paths. A path
step ending in ``[]`` walks a list; other steps walk into an object; the last step holds a
Reference whose ``reference`` text is read. Closure rules (source equals target, marked
``closure``) are followed to any depth. A caller adds a link by adding a row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple


class Rule(NamedTuple):
    task: str
    source: str
    target: str
    paths: tuple[str, ...]
    family: str
    closure: bool = False


def _pair(stem: str, source: str, paths: tuple[str, ...], family: str = "practitioner") -> list[Rule]:
    """A Practitioner rule and its PractitionerRole twin over the same paths."""
    return [
        Rule(f"{stem}-pract", source, "Practitioner", paths, family),
        Rule(f"{stem}-practrole", source, "PractitionerRole", paths, family),
    ]


# Task name, source type, target type and element paths of every forward hydration task.
RULES: tuple[Rule, ...] = tuple(
    [
        # Medications named by requests and dispenses.
        Rule("meddisp-med", "MedicationDispense", "Medication", ("medicationReference",), "medication"),
        Rule("medreq-med", "MedicationRequest", "Medication", ("medicationReference",), "medication"),
        # Report results, then panel members to any depth.
        Rule("dxr-results", "DiagnosticReport", "Observation", ("result[]",), "observation"),
        Rule("obs-members", "Observation", "Observation", ("hasMember[]",), "observation", closure=True),
        # Episodes of care.
        Rule("docref-epofcare", "DocumentReference", "EpisodeOfCare", ("context.encounter[]",), "episodeofcare"),
        Rule("enc-epofcare", "Encounter", "EpisodeOfCare", ("episodeOfCare[]",), "episodeofcare"),
        Rule("meddisp-epofcare", "MedicationDispense", "EpisodeOfCare", ("context",), "episodeofcare"),
    ]
    # Practitioners and practitioner roles.
    + _pair("allergy", "AllergyIntolerance", ("recorder", "asserter"))
    + _pair("cond", "Condition", ("recorder", "asserter"))
    + _pair("dxr", "DiagnosticReport", ("performer[]", "resultsInterpreter[]"))
    + _pair("doc", "DocumentReference", ("subject", "author[]", "authenticator"))
    + _pair("enc", "Encounter", ("participant[].individual",))
    + _pair("epofcare", "EpisodeOfCare", ("careManager",))
    + _pair("imm", "Immunization", ("performer[].actor",))
    + [
        Rule("meddisp-pract", "MedicationDispense", "Practitioner",
             ("performer[].actor", "receiver[]", "substitution.responsibleParty[]"), "practitioner"),
        Rule("meddisp-practrole", "MedicationDispense", "PractitionerRole",
             ("performer[].actor", "substitution.responsibleParty[]"), "practitioner"),
    ]
    + _pair("medreq", "MedicationRequest", ("reportedReference", "requester", "performer", "recorder"))
    + _pair("obs", "Observation", ("performer[]",))
    + _pair("pat", "Patient", ("generalPractitioner[]",))
    + _pair("procedure", "Procedure", ("recorder", "asserter", "performer[].actor"))
    + _pair("servreq", "ServiceRequest", ("requester", "performer[]"))
    + [
        Rule("practrole-pract", "PractitionerRole", "Practitioner", ("practitioner",), "practitioner"),
        # Locations, and their partOf ancestors.
        Rule("dev-loc", "Device", "Location", ("location",), "location"),
        Rule("dxr-loc", "DiagnosticReport", "Location", ("subject",), "location"),
        Rule("enc-loc", "Encounter", "Location",
             ("hospitalization.origin", "hospitalization.destination", "location[].location"), "location"),
        Rule("imm-loc", "Immunization", "Location", ("location",), "location"),
        Rule("meddisp-loc", "MedicationDispense", "Location", ("location", "destination"), "location"),
        Rule("obs-loc", "Observation", "Location", ("subject",), "location"),
        Rule("practrole-loc", "PractitionerRole", "Location", ("location[]",), "location"),
        Rule("proc-loc", "Procedure", "Location", ("location",), "location"),
        Rule("servreq-loc", "ServiceRequest", "Location", ("subject", "locationReference[]"), "location"),
        Rule("loc-loc", "Location", "Location", ("partOf",), "location", closure=True),
        # Organizations, and their partOf ancestors.
        Rule("dev-org", "Device", "Organization", ("owner",), "organization"),
        Rule("dxr-org", "DiagnosticReport", "Organization", ("performer[]", "resultsInterpreter[]"), "organization"),
        Rule("doc-org", "DocumentReference", "Organization", ("author[]", "authenticator", "custodian"), "organization"),
        Rule("enc-org", "Encounter", "Organization",
             ("hospitalization.origin", "hospitalization.destination", "serviceProvider"), "organization"),
        Rule("epofcare-org", "EpisodeOfCare", "Organization", ("managingOrganization",), "organization"),
        Rule("imm-org", "Immunization", "Organization",
             ("manufacturer", "performer[].actor", "protocolApplied[].authority"), "organization"),
        Rule("loc-org", "Location", "Organization", ("managingOrganization",), "organization"),
        Rule("meddisp-org", "MedicationDispense", "Organization", ("performer[].actor",), "organization"),
        Rule("medreq-org", "MedicationRequest", "Organization",
             ("reportedReference", "requester", "performer", "dispenseRequest.performer"), "organization"),
        Rule("obs-org", "Observation", "Organization", ("performer[]",), "organization"),
        Rule("pat-org", "Patient", "Organization",
             ("contact[].organization", "generalPractitioner[]", "managingOrganization"), "organization"),
        Rule("pract-org", "Practitioner", "Organization", ("qualification[].issuer",), "organization"),
        Rule("practrole-org", "PractitionerRole", "Organization", ("organization",), "organization"),
        Rule("proc-org", "Procedure", "Organization", ("performer[].actor", "performer[].onBehalfOf"), "organization"),
        Rule("servreq-org", "ServiceRequest", "Organization", ("requester", "performer[]"), "organization"),
        Rule("org-org", "Organization", "Organization", ("partOf",), "organization", closure=True),
    ]
)

# The reverse search: roles that point at a held Practitioner.
REVERSE_ROLE_TASK = "pract-practrole"
# The two note-inlining tasks.
INLINE_TASKS = {"DocumentReference": "doc-inline", "DiagnosticReport": "dxr-inline"}

# What users choose hydration by: all rules of a family, or the inlining of notes.
INLINE_FAMILY = "inline"
FAMILIES = ("medication", "observation", "episodeofcare", "practitioner", "location", "organization", INLINE_FAMILY)


def chosen_families(names: Sequence[str] | None) -> tuple[str, ...]:
    """The families that ``names`` choose, in any case: all for None or ``all``, and no unknown ones."""
    wanted = {n.casefold() for n in (names if names is not None else ("all",))}
    unknown = wanted - {*FAMILIES, "all"}
    if unknown:
        raise ValueError(f"Unknown hydration families {sorted(unknown)}; known are {', '.join(FAMILIES)}")
    return tuple(f for f in FAMILIES if f in wanted or "all" in wanted)


def rules_for(families=None, tasks=None, targets=None, sources=None) -> tuple[Rule, ...]:
    """Rules restricted by family, task name, target type or source type."""
    out = []
    for r in RULES:
        if families is not None and r.family not in families:
            continue
        if tasks is not None and r.task not in tasks:
            continue
        if targets is not None and r.target not in targets:
            continue
        if sources is not None and r.source not in sources:
            continue
        out.append(r)
    return tuple(out)


def producer_pairs(rules=RULES) -> list[tuple[str, str]]:
    """``(producer, produced)`` type pairs: exporting ``producer`` can add ``produced`` rows
    through the rules, directly or through other hydrated types (the reverse role search
    included). Computed from the rule table itself, which is a fixed list of a few dozen
    links."""
    step: dict[str, set[str]] = {}
    for r in rules:
        step.setdefault(r.source, set()).add(r.target)
    step.setdefault("Practitioner", set()).add("PractitionerRole")
    pairs = []
    for producer in sorted(step):
        seen: set[str] = set()
        todo = list(step[producer])
        while todo:
            t = todo.pop()
            if t not in seen:
                seen.add(t)
                todo.extend(step.get(t, ()))
        pairs.extend((producer, t) for t in sorted(seen))
    return pairs
