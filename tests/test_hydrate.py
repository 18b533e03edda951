"""Reference following: one hop, closures to any depth, the reverse role search, reruns."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortflow.operators import hydrate as Hy
from cohortflow.operators.rules import rules_for
from tests.conftest import records_df, ref, resource

MEDS = rules_for(families=("medication",))


def _added(added):
    return sorted((r["ref"], r["origin"]) for r in added.collect())


def test_only_followable_held_targets_are_added(spark):
    # Made-up requests naming a good, an absent, a temporarily failing, a Binary and a
    # contained medication.
    sources = records_df(spark, [
        resource("MedicationRequest", "r1", medicationReference=ref("Medication/good")),
        resource("MedicationRequest", "r2", medicationReference=ref("Medication/absent")),
        resource("MedicationRequest", "r3", medicationReference=ref("Medication/flaky")),
        resource("MedicationRequest", "r4", medicationReference=ref("Binary/b")),
        resource("MedicationRequest", "r5", medicationReference=ref("#contained")),
        resource("MedicationRequest", "r6", medicationReference=ref("Medication/good/_history/3")),
    ])
    store = records_df(spark, [resource("Medication", "good"), resource("Binary", "b")])
    fails = spark.createDataFrame([("Medication/flaky", True)], "reference string, retryable boolean")
    added, outcomes = Hy.hydrate(sources, store, MEDS, failures=fails)
    assert _added(added) == [("Medication/good", "referenced")]
    statuses = sorted((r["source_ref"], r["status"]) for r in outcomes.filter(F.col("target_key").isNotNull()).collect())
    assert statuses == [
        ("MedicationRequest/r1", "newly_done"),
        ("MedicationRequest/r2", "fatal_error"),
        ("MedicationRequest/r3", "retry_error"),
        ("MedicationRequest/r6", "already_done"),
    ]


def test_held_targets_are_not_added_and_rerun_adds_nothing(spark):
    sources = records_df(spark, [
        resource("MedicationRequest", "r1", medicationReference=ref("Medication/1")),
        resource("MedicationRequest", "r2", medicationReference=ref("Medication/2")),
        resource("Medication", "1"),
    ])
    store = records_df(spark, [resource("Medication", "1"), resource("Medication", "2")])
    added, _ = Hy.hydrate(sources, store, MEDS)
    assert _added(added) == [("Medication/2", "referenced")]
    again, _ = Hy.hydrate(sources.unionByName(added.select("ref", "resource_type", "body")), store, MEDS)
    assert again.count() == 0


def test_members_to_any_depth_once_each_despite_cycles(spark):
    obs = rules_for(families=("observation",))
    sources = records_df(spark, [resource("Observation", "0", hasMember=[ref("Observation/a")])])
    store = records_df(spark, [
        resource("Observation", "a", hasMember=[ref("Observation/b"), ref("Observation/c")]),
        resource("Observation", "b", hasMember=[ref("Observation/a")]),
        resource("Observation", "c", hasMember=[ref("Observation/d")]),
        resource("Observation", "d"),
    ])
    added, _ = Hy.hydrate(sources, store, obs)
    assert _added(added) == [(f"Observation/{k}", "members") for k in "abcd"]


def test_reverse_role_search(spark):
    pract = rules_for(families=("practitioner",))
    sources = records_df(spark, [
        resource("Practitioner", "p1"),
        resource("Encounter", "e1", participant=[{"individual": ref("Practitioner/p2")},
                                                 {"individual": ref("PractitionerRole/r2a")}]),
    ])
    store = records_df(spark, [
        resource("Practitioner", "p1"), resource("Practitioner", "p2"),
        resource("PractitionerRole", "r1", practitioner=ref("Practitioner/p1")),
        resource("PractitionerRole", "r2a", practitioner=ref("Practitioner/p2")),
        resource("PractitionerRole", "r2b", practitioner=ref("Practitioner/p2")),
    ])
    searched = spark.createDataFrame([("Practitioner/p1",)], "ref string")
    added, _ = Hy.hydrate(sources, store, pract, searched=searched)
    assert _added(added) == [
        ("Practitioner/p2", "referenced"),
        ("PractitionerRole/r2a", "referenced"),
        ("PractitionerRole/r2a", "searched"),
        ("PractitionerRole/r2b", "searched"),
    ]


def _bfs(edges, starts):
    depth = {s: 0 for s in starts}
    frontier = list(starts)
    while frontier:
        nxt = []
        for n in frontier:
            for m in edges.get(n, ()):
                if m not in depth:
                    depth[m] = depth[n] + 1
                    nxt.append(m)
        frontier = nxt
    return depth


def test_closure_equals_breadth_first_search(spark):
    rng = random.Random(7)
    nodes = [f"n{i}" for i in range(40)]
    edges: dict[str, set[str]] = {}
    for _ in range(70):
        a, b = rng.choice(nodes), rng.choice(nodes + ["dangling"])
        edges.setdefault(a, set()).add(b)
    starts = rng.sample(nodes, 4)
    edge_df = spark.createDataFrame([(a, b) for a, bs in edges.items() for b in bs], "src string, dst string")
    start_df = spark.createDataFrame([(s,) for s in starts], "node string")
    got = {r["node"]: r["depth"] for r in Hy.closure_depths(start_df, edge_df).collect()}
    assert got == _bfs(edges, starts)


def test_ancestors_list_cycle_members_themselves(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "x")], "src string, dst string")
    got = sorted(tuple(r) for r in Hy.ancestor_pairs(edges).select("node", "ancestor", "depth").collect())
    assert ("a", "a", 3) in got and ("a", "b", 1) in got and ("a", "c", 2) in got
    assert ("d", "x", 1) in got and len(got) == 10
