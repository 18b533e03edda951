"""Search filters, type selection and since cutoffs as predicates on made-up records."""

from __future__ import annotations

import pytest

from cohortflow.operators import filters as flt
from tests.conftest import records_df, ref, resource


def _cat(*codes, system="http://terminology.hl7.org/CodeSystem/observation-category"):
    return [{"coding": [{"system": system, "code": c} for c in codes]}]


@pytest.fixture(scope="module")
def recs(spark):
    # Made-up records covering each kind of search parameter.
    return records_df(spark, [
        resource("Observation", "lab", status="final", category=_cat("laboratory"),
                 effectiveDateTime="2019-06-01T00:00:00Z", subject=ref("Patient/p1")),
        resource("Observation", "vital", status="amended", category=_cat("vital-signs"),
                 effectiveDateTime="2021-01-01", subject=ref("Patient/p2/_history/3")),
        resource("Observation", "odd", status="final", category=_cat("Laboratory")),
        resource("Observation", "bare", status="final"),
        resource("Condition", "c1", category=_cat("problem-list-item", system="x"), clinicalStatus={"text": "a"},
                 recordedDate="2020-05"),
        resource("Condition", "c2", category=_cat("problem-list-item", system="x"), recordedDate="2022"),
        resource("Patient", "p1", identifier=[{"system": "urn:mrn", "value": "42"}], gender="female"),
        resource("Patient", "p2", identifier=[{"value": "42"}], gender="male"),
        resource("Encounter", "e1", subject=ref("Patient/p1")),
    ])


def _ids(df):
    return sorted(r["ref"] for r in df.collect())


def test_or_across_filters_and_within_values(spark, recs):
    filters = {"Observation": [{"category": ["laboratory", "vital-signs"], "status": ["final"]},
                               {"status": ["amended"]}]}
    got = _ids(flt.apply_type_filters(recs, filters))
    assert "Observation/lab" in got and "Observation/vital" in got
    assert "Observation/odd" not in got and "Observation/bare" not in got
    assert "Encounter/e1" in got and "Patient/p1" in got


def test_token_system_and_missing(spark, recs):
    got = _ids(flt.apply_type_filters(recs, {"Condition": [{"category": ["x|problem-list-item"],
                                                             "clinical-status:missing": ["true"]}]}))
    assert [r for r in got if r.startswith("Condition")] == ["Condition/c2"]
    got = _ids(flt.apply_type_filters(recs, {"Patient": [{"identifier": ["urn:mrn|42"]}]}))
    assert [r for r in got if r.startswith("Patient")] == ["Patient/p1"]
    got = _ids(flt.apply_type_filters(recs, {"Patient": [{"identifier": ["42"], "gender": ["male"]}]}))
    assert [r for r in got if r.startswith("Patient")] == ["Patient/p2"]


def test_dates_and_patient_references(spark, recs):
    got = _ids(flt.apply_type_filters(recs, {"Observation": [{"date": ["lt2020-01-01"]}]}))
    assert [r for r in got if r.startswith("Observation")] == ["Observation/lab"]
    got = _ids(flt.apply_type_filters(recs, {"Observation": [{"patient": ["p2"]}]}))
    assert [r for r in got if r.startswith("Observation")] == ["Observation/vital"]
    # A date-only creation field later on the cutoff's own day still counts as after it.
    got = _ids(flt.created_since(recs.filter("resource_type = 'Condition'"), "2022-12-31T12:00:00Z"))
    assert got == ["Condition/c2"]


def test_filters_on_unselected_types_and_unknown_names_fail(spark, recs):
    with pytest.raises(ValueError):
        flt.apply_type_filters(recs, {"Device": [{"status": ["x"]}]}, types=["Observation"])
    with pytest.raises(ValueError):
        flt.select_types(recs, ["Observation", "NotAType"])


def test_default_categories_are_case_sensitive(spark, recs):
    got = _ids(flt.default_observations(recs))
    assert "Observation/lab" in got and "Observation/vital" in got
    assert "Observation/odd" not in got and "Observation/bare" not in got


def test_since_per_type_null_keeps_history(spark):
    rows = records_df(spark, [
        resource("Observation", "o1", meta={"lastUpdated": "2024-01-01T00:00:00Z"}),
        resource("Observation", "o2", meta={"lastUpdated": "2024-03-01"}),
        resource("Condition", "c1", meta={"lastUpdated": "2001-01-01"}),
        resource("Encounter", "e1"),
    ])
    got = _ids(flt.since_per_type(rows, {"Observation": "2024-02-12T09:10:00Z", "Condition": None}))
    assert got == ["Condition/c1", "Encounter/e1", "Observation/o2"]
