"""Search terms on dates and absent elements, rosters headed ``id``, deep chains, and note versions."""

from __future__ import annotations

import json

import pytest
from cohortflow.operators import filters as flt
from cohortflow.operators import hydrate as H
from cohortflow.plans import extraction
from tests.conftest import records_df, resource


def test_date_terms_read_each_types_own_element(spark):
    rows = records_df(spark, [resource("Encounter", "e", period={"start": "2001-05-01"}),
                              resource("Procedure", "p", performedDateTime="1980-01-01")])
    kept = flt.apply_type_filters(rows, {t: [{"date": ["ge1990-01-01"]}] for t in ("Encounter", "Procedure")})
    assert [r["ref"] for r in kept.collect()] == ["Encounter/e"]
    with pytest.raises(ValueError, match="not defined"):
        flt.term_predicate("Patient", "date", ["ge1990-01-01"])
    with pytest.raises(ValueError, match="not defined"):
        flt.term_predicate("Condition", "categroy:missing", ["true"])


def test_rosters_headed_id_hold_record_numbers(spark):
    system = extraction.RECORD_NUMBER_SYSTEM
    pts = records_df(spark, [resource("Patient", p, identifier=[{"system": system, "value": n}]) for p, n in (("a", "1"), ("b", "2"))])
    lines = spark.createDataFrame([("r.csv", 1, "ID,x"), ("r.csv", 2, "2,y")], "roster_file string, line_no bigint, line string")
    assert [r[0] for r in extraction.roster_cohort(pts, lines).collect()] == ["b"]


def test_closures_have_no_depth_limit(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(70)], "src int, dst int")
    reached = H.closure_depths(spark.createDataFrame([(0,)], "node int"), edges)
    assert reached.agg({"depth": "max"}).first()[0] == 70
