"""Merged patients: groups of any shape, their survivors and the rewritten records."""

from __future__ import annotations

import json
import random

from cohortflow.operators import merges
from cohortflow.operators.cohorts import patient_merges
from tests.conftest import records_df, ref, resource


def _roots(links):
    """Smallest member of each node's group, by plain search."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    roots = {}
    for node in sorted(near):
        todo = [] if node in roots else [node]
        while todo:
            n = todo.pop()
            if n not in roots:
                roots[n] = node
                todo += near[n]
    return roots


def test_groups_match_a_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    chain = list(range(1000))
    rng.shuffle(chain)
    links = [(f"c{a}", f"c{b}") for a, b in zip(chain, chain[1:])]
    links += [("hub", f"s{i}") for i in range(300)] + [("x1", "x2"), ("x2", "x3"), ("x3", "x1"), ("x1", "x1"), ("own", "own")]
    links += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(150)] + [("x1", "x2")]
    rounds, write = [], merges.checkpointed
    monkeypatch.setattr(merges, "checkpointed", lambda df: rounds.append(1) or write(df))
    found = merges.connected(spark.createDataFrame(links, "a string, b string")).collect()
    assert {r["node"]: r["root"] for r in found} == _roots(links) and len(found) == len(_roots(links))
    assert len(rounds) < 15


def test_no_merges_change_nothing(spark):
    records = records_df(spark, [resource("Patient", "a")]).selectExpr("*", "'a' as patient_id")
    none = merges.survivors(patient_merges(records), records)
    assert [r["survivor_id"] for r in merges.name_survivors(records, none).collect()] == ["a"]


def test_records_name_the_survivor_and_keep_the_rest(spark):
    """A held patient survives before a missing one, and one nobody replaces before the others."""
    replaces = lambda *ids: [{"type": "replaces", "other": ref(f"Patient/{i}")} for i in ids]
    patients = [resource("Patient", "b", link=replaces("a")), resource("Patient", "a", link=replaces("0")), resource("Patient", "c")]
    merged = merges.survivors(patient_merges(records_df(spark, patients)), spark.createDataFrame([("a",), ("b",), ("c",)], "patient_id string"))
    assert sorted(map(tuple, merged.collect())) == [("0", "b"), ("a", "b")]
    bodies = ['{"resourceType":"Observation","id":"o","subject":{"reference":"Patient/a/_history/2","display":"é"},"value":1.50,"performer":[{"reference":"Patient/a"}]}',
              '{"resourceType":"Device","id":"d","patient":{"reference":"Patient/0"},"n":1E+2}',
              '{"resourceType":"Patient","id":"a","link":[]}', '{ "resourceType":"Patient", "id":"c"}']
    rows = [(json.loads(b)["resourceType"], p, b) for b, p in zip(bodies, ["a", "0", "a", "c"])]
    named = merges.name_survivors(spark.createDataFrame(rows, "resource_type string, patient_id string, body string"), merged)
    want = [bodies[0].replace("Patient/a/_history/2", "Patient/b"), bodies[1].replace("Patient/0", "Patient/b"),
            bodies[2].replace('"a"', '"b"'), bodies[3]]
    assert sorted(r["body"] for r in named.collect()) == sorted(want)
